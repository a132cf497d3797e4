SELECT grouping(order_year, region, category)::INT AS grouping_level, order_year, region, category,
       sum(amount) AS total_sales, count(*) AS sales_count,
       count(DISTINCT sales_order_id) AS order_count, count(DISTINCT customer_id) AS customer_count
FROM (SELECT *, year(order_date)::INT AS order_year FROM sales)
JOIN products USING (product_id)
LEFT JOIN sales_territory USING (territory_id)
GROUP BY CUBE (order_year, region, category)
HAVING count(*) > 0
