WITH sizes AS (
    SELECT 'order_header_enlarged' AS table_name, count(*) AS n, max(sales_order_id) AS top,
           count(*) * (SELECT count(*) FROM offsets) AS added
    FROM order_header
    UNION ALL
    SELECT 'order_detail_enlarged', count(*), max(sales_order_detail_id),
           (SELECT count(*) FROM sales) * (SELECT count(*) FROM offsets)
    FROM order_detail
),
stages AS (
    SELECT *, unnest(['copied', 'stopped', 'resumed', 'repeated']) AS stage,
           unnest([0, 0, added, added]) AS visible
    FROM sizes
)
SELECT stage, table_name, n + visible AS row_count, n + visible AS id_count, top + visible AS max_id
FROM stages
