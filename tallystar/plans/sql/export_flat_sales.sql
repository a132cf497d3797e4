SELECT sales_order_detail_id, 'SO' || sales_order_id AS sales_order_number, order_date,
       customer_name, segment, territory_name, region, product_name, category, subcategory,
       order_qty, amount AS sales_amount
FROM sales
LEFT JOIN sales_territory USING (territory_id)
LEFT JOIN sales_customer USING (customer_id)
LEFT JOIN products USING (product_id)
