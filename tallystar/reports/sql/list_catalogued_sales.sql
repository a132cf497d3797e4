SELECT sales_order_detail_id, order_date_key, product_id, product_name, category, subcategory,
       amount AS sales_amount
FROM sales JOIN products USING (product_id)
