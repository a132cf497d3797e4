WITH sold AS (
    SELECT category, date_trunc('month', order_date)::DATE AS order_month, amount
    FROM sales JOIN products USING (product_id)
),
zeros AS (
    SELECT category, unnest((SELECT list(DISTINCT date_trunc('month', day)::DATE) FROM calendar)), 0
    FROM (SELECT DISTINCT category FROM sold)
),
totals AS (
    SELECT category, order_month, sum(amount) AS total_sales
    FROM (SELECT * FROM sold UNION ALL SELECT * FROM zeros)
    GROUP BY ALL
)
SELECT *,
       sum(total_sales) OVER (PARTITION BY category, year(order_month) ORDER BY order_month)
           AS year_to_date,
       lag(total_sales, 12) OVER (PARTITION BY category ORDER BY order_month) AS prior_year_sales,
       (total_sales - prior_year_sales)::DOUBLE / nullif(prior_year_sales, 0)::DOUBLE AS growth
FROM totals
