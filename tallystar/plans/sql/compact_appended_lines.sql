WITH stored AS (
    SELECT product_id, sales_order_id, amount FROM lines
    UNION ALL
    SELECT product_id, sales_order_id, amount FROM line_changes
    WHERE change_type = 'I' AND sales_order_id IS NOT NULL AND sales_order_detail_id IS NOT NULL
),
totals AS (
    SELECT product_id, count(*) AS line_count, count(DISTINCT sales_order_id) AS order_count,
           sum(amount) AS total_sales
    FROM stored
    GROUP BY ALL
)
SELECT unnest(['appended', 'compacted']) AS stage, * FROM totals
