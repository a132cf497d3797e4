SELECT sales_order_detail_id, sales_order_id, product_id, order_qty, amount AS line_total
FROM lines SEMI JOIN report_request USING (product_id)
