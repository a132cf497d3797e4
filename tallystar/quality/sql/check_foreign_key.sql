WITH all_headers AS (
    SELECT 'order_header' AS table_name, * FROM order_header
    UNION ALL BY NAME
    SELECT 'order_header_feed' AS table_name, * FROM header_changes
),
all_lines AS (
    SELECT 'order_detail' AS table_name, * FROM order_detail
    UNION ALL BY NAME
    SELECT 'order_detail_feed' AS table_name, * FROM line_changes
),
missing AS (
    SELECT table_name, 'customer_id' AS column_name, customer_id AS missing_key
    FROM all_headers ANTI JOIN sales_customer USING (customer_id)
    UNION ALL
    SELECT table_name, 'territory_id', territory_id
    FROM all_headers ANTI JOIN sales_territory USING (territory_id)
    UNION ALL
    SELECT table_name, 'order_date', strftime(order_date, '%Y%m%d')::BIGINT
    FROM all_headers ANTI JOIN calendar ON order_date::DATE = day
    UNION ALL
    SELECT table_name, 'product_id', product_id
    FROM all_lines ANTI JOIN sales_product USING (product_id)
    UNION ALL
    SELECT table_name, 'sales_order_id', l.sales_order_id
    FROM all_lines l
    ANTI JOIN order_header USING (sales_order_id)
    ANTI JOIN header_changes c
        ON c.sales_order_id = l.sales_order_id AND table_name = 'order_detail_feed'
)
SELECT *, count(*) AS row_count FROM missing WHERE missing_key IS NOT NULL GROUP BY ALL
