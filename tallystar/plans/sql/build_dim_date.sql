SELECT strftime(day, '%Y%m%d')::INT AS date_key, day AS full_date, year(day)::INT AS calendar_year,
       quarter(day)::INT AS calendar_quarter, month(day)::INT AS calendar_month,
       day(day)::INT AS day_of_month
FROM calendar
