WITH orders AS (SELECT * FROM order_header WHERE status NOT IN (4, 6)),
entries AS (
    SELECT territory_id, day, sub_total + tax_amt + freight AS total_due, due_date
    FROM orders JOIN calendar
        ON day >= order_date::DATE AND day < coalesce(ship_date::DATE, 'infinity')
    UNION ALL
    SELECT territory_id, unnest((SELECT list(day) FROM calendar)), 0, NULL
    FROM (SELECT DISTINCT territory_id FROM orders)
)
SELECT territory_id, day AS backlog_day, count(due_date) AS open_orders,
       sum(total_due) AS open_value, count(*) FILTER (due_date::DATE < day) AS overdue_orders
FROM entries
GROUP BY territory_id, day
