WITH entries AS (
    SELECT territory_id, order_date::DATE AS order_day, amount FROM sales
    UNION ALL
    SELECT territory_id, unnest((SELECT list(day) FROM calendar)), 0
    FROM (SELECT DISTINCT territory_id FROM sales)
),
totals AS (SELECT territory_id, order_day, sum(amount) AS total_sales FROM entries GROUP BY ALL)
SELECT *, sum(total_sales) OVER (w ROWS 6 PRECEDING) AS sales_7_days,
       sum(total_sales) OVER (w ROWS 27 PRECEDING) AS sales_28_days
FROM totals
WINDOW w AS (PARTITION BY territory_id ORDER BY order_day)
