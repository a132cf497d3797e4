WITH mentions AS (
    SELECT customer_id, order_date FROM order_header
    UNION ALL SELECT customer_id, order_date FROM order_header_feed WHERE customer_id IS NOT NULL
    UNION ALL SELECT customer_id, NULL FROM sales_customer
)
SELECT m.customer_id, customer_name, segment, c.customer_id IS NULL AS is_inferred,
       min(order_date) AS first_order_date
FROM mentions m LEFT JOIN sales_customer c ON c.customer_id = m.customer_id
GROUP BY ALL
