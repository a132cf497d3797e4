SELECT order_date_key, territory_id, sum(amount) AS total_sales, count(*) AS sales_count
FROM sales
GROUP BY ALL
