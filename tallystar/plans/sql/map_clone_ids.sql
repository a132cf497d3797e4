WITH skipped AS (
    SELECT greatest(max(sales_order_id) - (SELECT max(sales_order_id) FROM order_header), 0) AS ids
    FROM order_detail
)
SELECT sales_order_id AS orig_sales_order_id, day(shift)::INT AS day_offset,
       clone_id + (SELECT ids FROM skipped) AS new_sales_order_id
FROM clones
