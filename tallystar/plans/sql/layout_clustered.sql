SELECT order_date_key, customer_id, sum(amount) AS total_sales, count(*) AS sales_count
FROM sales
WHERE order_date_key BETWEEN 20100101 AND 20201231
GROUP BY ALL
