WITH daily AS (
    SELECT order_date_key, category, sum(amount) AS amount, count(*) AS n
    FROM sales JOIN products USING (product_id)
    GROUP BY ALL
)
SELECT from_date_key, to_date_key, category, sum(amount) AS total_sales,
       sum(n)::BIGINT AS sales_count
FROM (SELECT DISTINCT from_date_key, to_date_key FROM report_request)
JOIN daily ON order_date_key BETWEEN coalesce(from_date_key, 0) AND coalesce(to_date_key, 99999999)
GROUP BY ALL
