SELECT sales_order_id AS orig_sales_order_id, order_date + shift AS order_date,
       day(shift)::INT AS day_offset
FROM order_header JOIN clones USING (sales_order_id)
