SELECT year(order_date)::INT AS order_year, ship_method_id, count(*) AS order_count,
       count(ship_date) AS shipped_count, count(*) FILTER (ship_date > due_date) AS late_count,
       avg(days) AS mean_days,
       list_sort(list(days), 'ASC', 'NULLS LAST')[(count(days) * 50 + 99) // 100] AS median_days,
       list_sort(list(days), 'ASC', 'NULLS LAST')[(count(days) * 90 + 99) // 100] AS p90_days
FROM (SELECT *, (ship_date::DATE - order_date::DATE)::INT AS days FROM order_header)
GROUP BY order_year, ship_method_id
