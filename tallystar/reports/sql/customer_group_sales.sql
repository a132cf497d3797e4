WITH RECURSIVE members AS (
    SELECT customer_id AS owner_id, customer_id FROM sales_customer
    UNION
    SELECT owner_id, c.customer_id
    FROM sales_customer c JOIN members ON members.customer_id = c.parent_customer_id
)
SELECT owner_id AS customer_id, count(DISTINCT m.customer_id) AS group_size,
       coalesce(sum(sub_total) FILTER (m.customer_id = owner_id), 0) AS own_sub_total,
       count(sub_total) AS group_orders, coalesce(sum(sub_total), 0) AS group_sub_total
FROM members m LEFT JOIN order_header USING (customer_id)
GROUP BY owner_id
