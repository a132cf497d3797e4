SELECT sales_order_id, account_number || '/' || purchase_order_number AS remittance_text
FROM order_header
