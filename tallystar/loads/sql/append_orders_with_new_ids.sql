WITH new_orders AS (
    SELECT * FROM header_changes WHERE change_type = 'I' AND sales_order_id IS NOT NULL
    QUALIFY change_id = min(change_id) OVER (PARTITION BY sales_order_id)
),
numbered AS (
    SELECT *, (SELECT coalesce(max(sales_order_id), 0) FROM order_header)
                  + row_number() OVER (ORDER BY order_date NULLS FIRST, sales_order_id) AS new_id
    FROM new_orders
)
SELECT sales_order_id AS orig_sales_order_id, new_id AS new_sales_order_id,
       'SO' || new_id AS sales_order_number, order_date
FROM numbered
