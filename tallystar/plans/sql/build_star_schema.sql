WITH links AS (
    SELECT unnest(['dim_date', 'dim_customer', 'dim_product', 'dim_territory']) AS table_name,
           unnest([order_date_key, customer_id, product_id, territory_id]) AS id
    FROM sales
),
members AS (
    SELECT 'dim_date' AS table_name, strftime(day, '%Y%m%d')::BIGINT AS id FROM calendar
    UNION ALL SELECT 'dim_customer', customer_id FROM sales_customer
    UNION ALL SELECT 'dim_product', product_id FROM sales_product
    UNION ALL SELECT 'dim_territory', territory_id FROM sales_territory
),
used AS (SELECT * FROM members SEMI JOIN links USING (table_name, id)),
dangling AS (SELECT * FROM links ANTI JOIN members USING (table_name, id))
SELECT name AS table_name,
       (SELECT count(*) FROM members m WHERE m.table_name = name) AS row_count,
       (SELECT count(*) FROM used u WHERE u.table_name = name) AS used_rows,
       (SELECT count(id) FROM dangling d WHERE d.table_name = name) AS dangling_facts,
       NULL::DECIMAL(38, 6) AS total_sales
FROM unnest(['dim_date', 'dim_customer', 'dim_product', 'dim_territory']) AS names(name)
UNION ALL
SELECT 'fact_sales', count(*), NULL, NULL, coalesce(sum(amount), 0) FROM sales
