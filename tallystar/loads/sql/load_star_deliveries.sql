WITH deliveries AS (
    SELECT date_trunc('month', received_at)::DATE AS delivery_month FROM order_header_feed
    UNION SELECT date_trunc('month', received_at)::DATE FROM order_detail_feed
    UNION SELECT date_trunc('month', received_at)::DATE FROM sales_customer_feed
),
versions AS (
    SELECT 'order' AS kind, sales_order_id AS id, * FROM order_header
    UNION ALL BY NAME SELECT 'order' AS kind, sales_order_id AS id, * FROM header_changes
    UNION ALL BY NAME SELECT 'line' AS kind, sales_order_detail_id AS id, * FROM lines
    UNION ALL BY NAME SELECT 'line' AS kind, sales_order_detail_id AS id, * FROM line_changes
    UNION ALL BY NAME SELECT 'customer' AS kind, customer_id AS id, * FROM sales_customer
    UNION ALL BY NAME SELECT 'customer' AS kind, customer_id AS id, * FROM sales_customer_feed
),
states AS (
    SELECT *, change_type IS DISTINCT FROM 'D' AS is_there
    FROM versions
    JOIN deliveries ON received_at IS NULL OR date_trunc('month', received_at) <= delivery_month
    WHERE id IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY delivery_month, kind, id ORDER BY change_id DESC NULLS LAST) = 1
)
SELECT delivery_month, year(o.order_date)::INT AS order_year, c.segment, category,
       count(*) AS sales_count, sum(l.amount) AS total_sales
FROM (FROM states WHERE kind = 'line' AND is_there) l
JOIN (FROM states WHERE kind = 'order' AND is_there) o USING (delivery_month, sales_order_id)
LEFT JOIN (SELECT delivery_month AS month, id, segment FROM states WHERE kind = 'customer') c
    ON c.month = delivery_month AND c.id = o.customer_id
LEFT JOIN products p ON p.product_id = l.product_id
GROUP BY ALL
