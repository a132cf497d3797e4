SELECT sales_order_detail_id, sales_order_id, order_date_key, customer_id, product_id, territory_id,
       order_qty, amount AS sales_amount
FROM sales
