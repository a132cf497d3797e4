SELECT category, subcategory, sum(sales_amount) AS total_sales, count(*) AS sales_count
FROM stored_fact_sales JOIN stored_dim_product USING (product_id)
WHERE order_date_key BETWEEN 20100101 AND 20201231
GROUP BY ALL
ORDER BY total_sales DESC NULLS LAST
