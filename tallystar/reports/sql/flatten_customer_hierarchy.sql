WITH RECURSIVE rooted AS (
    SELECT customer_id, customer_id AS root_customer_id, customer_name AS root_name, 0 AS depth
    FROM sales_customer c ANTI JOIN sales_customer p ON p.customer_id = c.parent_customer_id
    UNION ALL
    SELECT c.customer_id, root_customer_id, root_name, depth + 1
    FROM sales_customer c JOIN rooted ON rooted.customer_id = c.parent_customer_id
)
SELECT customer_id, root_customer_id, root_name, depth, depth IS NULL AS has_loop
FROM sales_customer LEFT JOIN rooted USING (customer_id)
