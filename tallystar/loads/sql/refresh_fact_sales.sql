SELECT sales_order_detail_id, sales_order_id, strftime(order_date, '%Y%m%d')::INT AS order_date_key,
       customer_id, product_id, territory_id, order_qty, amount AS sales_amount
FROM current_lines JOIN current_headers USING (sales_order_id)
