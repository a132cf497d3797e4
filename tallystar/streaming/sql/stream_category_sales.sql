SELECT category, subcategory, sum(amount) AS total_sales, count(*) AS sales_count
FROM last_line_changes JOIN products USING (product_id)
WHERE change_type <> 'D'
GROUP BY ALL
