WITH new_orders AS (
    SELECT * FROM header_changes WHERE change_type = 'I' AND sales_order_id IS NOT NULL
    QUALIFY change_id = min(change_id) OVER (PARTITION BY sales_order_id)
),
order_map AS (
    SELECT sales_order_id,
           (SELECT coalesce(max(sales_order_id), 0) FROM order_header)
               + row_number() OVER (ORDER BY order_date NULLS FIRST, sales_order_id) AS new_id
    FROM new_orders
),
new_lines AS (
    SELECT * FROM line_changes WHERE change_type = 'I' AND sales_order_detail_id IS NOT NULL
    QUALIFY change_id = min(change_id) OVER (PARTITION BY sales_order_detail_id)
)
SELECT sales_order_detail_id AS orig_sales_order_detail_id, sales_order_id AS orig_sales_order_id,
       (SELECT coalesce(max(sales_order_detail_id), 0) FROM order_detail)
           + row_number() OVER (ORDER BY sales_order_detail_id) AS new_sales_order_detail_id,
       new_id AS new_sales_order_id, amount AS line_total
FROM new_lines JOIN order_map USING (sales_order_id)
