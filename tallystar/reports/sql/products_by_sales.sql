SELECT product_id, sum(amount) AS total_sales, count(*) AS sales_count
FROM lines
GROUP BY ALL
ORDER BY total_sales DESC, product_id
