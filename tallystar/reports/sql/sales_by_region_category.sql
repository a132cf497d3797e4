SELECT region, category, sum(amount) AS total_sales, count(*) AS sales_count
FROM sales JOIN products USING (product_id) JOIN sales_territory USING (territory_id)
WHERE order_date_key BETWEEN 20100101 AND 20201231
GROUP BY ALL
ORDER BY total_sales DESC
