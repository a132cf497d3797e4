WITH mentions AS (
    SELECT 'sales_order_number' AS key_name, 'SO' || sales_order_id AS key_text, true AS is_asked
    FROM order_header_feed
    UNION ALL BY NAME
    SELECT 'header_rowguid' AS key_name, rowguid AS key_text, true AS is_asked
    FROM order_header_feed
    UNION ALL BY NAME
    SELECT 'detail_rowguid' AS key_name, rowguid AS key_text, true AS is_asked
    FROM order_detail_feed
    UNION ALL BY NAME
    SELECT unnest(['sales_order_number', 'header_rowguid']) AS key_name,
           unnest(['SO' || sales_order_id, rowguid]) AS key_text, sales_order_id, customer_id,
           (sub_total + tax_amt + freight)::DECIMAL(19, 4) AS total_due, modified_date
    FROM order_header
    UNION ALL BY NAME
    SELECT 'detail_rowguid' AS key_name, rowguid AS key_text, sales_order_id, sales_order_detail_id,
           product_id, amount AS line_total, modified_date
    FROM lines
),
keyed AS (
    SELECT *,
           if(key_name = 'sales_order_number', key_text,
              translate(key_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
               AS key_value
    FROM mentions
)
SELECT key_name, key_value, sales_order_id IS NOT NULL AS is_found, sales_order_id,
       sales_order_detail_id, customer_id, product_id, total_due, line_total, modified_date
FROM (SELECT DISTINCT key_name, key_value FROM keyed WHERE is_asked AND key_value IS NOT NULL)
LEFT JOIN (SELECT * FROM keyed WHERE is_asked IS NULL) USING (key_name, key_value)
