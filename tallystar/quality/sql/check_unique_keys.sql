WITH all_headers AS (
    SELECT sales_order_id, rowguid FROM order_header
    UNION ALL
    SELECT sales_order_id, rowguid FROM header_changes WHERE change_type = 'I'
),
guids AS (
    SELECT 'header_rowguid' AS key_name, rowguid FROM all_headers
    UNION ALL SELECT 'detail_rowguid', rowguid FROM order_detail
    UNION ALL SELECT 'detail_rowguid', rowguid FROM line_changes WHERE change_type = 'I'
),
key_values AS (
    SELECT key_name,
           translate(rowguid, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS key_value
    FROM guids
    UNION ALL
    SELECT 'sales_order_number', coalesce('SO' || sales_order_id, '*** ERROR ***') FROM all_headers
)
SELECT *, count(*) AS row_count FROM key_values GROUP BY ALL HAVING count(*) > 1
