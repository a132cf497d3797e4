SELECT category, year(order_date) AS order_year, count(*) AS sales_count,
       count(DISTINCT customer_id) AS customers
FROM sales JOIN products USING (product_id)
GROUP BY category, ROLLUP (order_year)
