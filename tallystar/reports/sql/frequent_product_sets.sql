WITH RECURSIVE contents AS (SELECT DISTINCT sales_order_id, product_id FROM order_detail),
threshold AS (SELECT greatest(5, count(DISTINCT sales_order_id) / 1000) AS least FROM contents),
grown AS (
    SELECT [product_id] AS items, list(sales_order_id) AS baskets FROM contents GROUP BY product_id
    UNION ALL
    SELECT list_append(items, product_id), list(sales_order_id)
    FROM (SELECT items, unnest(baskets) AS sales_order_id FROM grown)
    JOIN contents USING (sales_order_id)
    WHERE product_id > items[-1]
    GROUP BY items, product_id
    HAVING count(*) >= (SELECT least FROM threshold)
)
SELECT array_to_string(items, ',') AS product_ids, len(items)::INT AS set_size,
       len(baskets) AS order_count
FROM grown
WHERE len(items) > 1
