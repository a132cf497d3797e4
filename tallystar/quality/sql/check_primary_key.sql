WITH all_lines AS (
    SELECT sales_order_id, sales_order_detail_id FROM order_detail
    UNION ALL
    SELECT sales_order_id, sales_order_detail_id FROM line_changes WHERE change_type = 'I'
),
all_headers AS (
    SELECT sales_order_id FROM order_header
    UNION ALL
    SELECT sales_order_id FROM header_changes WHERE change_type = 'I'
),
key_values AS (
    SELECT 'detail' AS key_name, *,
           sales_order_id IS NULL OR sales_order_detail_id IS NULL AS has_null
    FROM all_lines
    UNION ALL
    SELECT 'fact', NULL, sales_order_detail_id, sales_order_detail_id IS NULL FROM all_lines
    UNION ALL
    SELECT 'header', sales_order_id, NULL, sales_order_id IS NULL FROM all_headers
)
SELECT key_name, sales_order_id, sales_order_detail_id, count(*) AS row_count,
       if(has_null, 'null', 'duplicate') AS problem
FROM key_values
GROUP BY key_name, sales_order_id, sales_order_detail_id, has_null
HAVING has_null OR count(*) > 1
