SELECT sales_order_detail_id, (list_price * order_qty)::DECIMAL(38, 6) AS at_list_price,
       at_list_price - amount AS below_list_price
FROM lines LEFT JOIN sales_product USING (product_id)
