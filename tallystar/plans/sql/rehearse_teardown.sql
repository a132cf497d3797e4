SELECT 'order_header' AS object_name, count(*) AS rows_before, true AS exists_after,
       count(*) AS rows_after
FROM order_header
UNION ALL SELECT 'order_detail', count(*), true, count(*) FROM order_detail
UNION ALL SELECT 'fact_sales', count(*), false, NULL FROM sales
UNION ALL SELECT 'dim_date', count(*), false, NULL FROM calendar
UNION ALL SELECT 'dim_customer', count(*), false, NULL FROM sales_customer
UNION ALL SELECT 'dim_product', count(*), false, NULL FROM sales_product
UNION ALL SELECT 'dim_territory', count(*), false, NULL FROM sales_territory
UNION ALL SELECT 'fact_namespace', NULL, false, NULL
UNION ALL SELECT 'dim_namespace', NULL, false, NULL
