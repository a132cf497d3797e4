WITH ids AS (
    SELECT 'order_header' AS table_name, sales_order_id AS id FROM order_header
    UNION ALL
    SELECT 'order_detail', sales_order_detail_id FROM order_detail
)
SELECT table_name, lag(id) OVER (PARTITION BY table_name ORDER BY id) + 1 AS gap_start,
       id - 1 AS gap_end, id - gap_start AS missing_count
FROM ids
QUALIFY missing_count > 0
