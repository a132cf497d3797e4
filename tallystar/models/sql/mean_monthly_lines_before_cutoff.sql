SELECT subcategory_id, count(*) FILTER (order_date_key >= 20190701) / 12 AS mean_lines
FROM sales JOIN sales_product USING (product_id)
WHERE subcategory_id IS NOT NULL AND order_date_key < 20200701
GROUP BY ALL
