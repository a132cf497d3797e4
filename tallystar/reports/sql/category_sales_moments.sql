SELECT category, count(*) AS sales_count, sum(amount) AS total_sales,
       sum(amount::DOUBLE ** 2) AS squared_sales
FROM sales JOIN products USING (product_id)
WHERE order_date_key BETWEEN 20100101 AND 20201231
GROUP BY ALL
