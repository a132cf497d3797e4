SELECT product_id FROM order_detail
UNION SELECT product_id FROM order_detail_feed WHERE product_id IS NOT NULL
UNION SELECT product_id FROM report_request WHERE product_id IS NOT NULL
