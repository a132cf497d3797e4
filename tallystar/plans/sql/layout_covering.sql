SELECT order_date_key, product_id, sum(amount) AS total_sales, sum(order_qty)::BIGINT AS units,
       count(*) AS sales_count
FROM sales
WHERE order_date_key BETWEEN 20100101 AND 20201231
GROUP BY ALL
