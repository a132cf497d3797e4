SELECT 'order_header' AS table_name, count(*) AS row_count, min(sales_order_id) AS min_id,
       max(sales_order_id) AS max_id,
       list_sum([UNPACK(count(*) - count(COLUMNS(*)))])::BIGINT AS null_cells
FROM order_header
UNION ALL
SELECT 'order_detail', count(*), min(sales_order_detail_id), max(sales_order_detail_id),
       list_sum([UNPACK(count(*) - count(COLUMNS(*)))])::BIGINT
FROM order_detail
UNION ALL
SELECT 'sales_customer', count(*), min(customer_id), max(customer_id),
       list_sum([UNPACK(count(*) - count(COLUMNS(*)))])::BIGINT
FROM sales_customer
UNION ALL
SELECT 'sales_product', count(*), min(product_id), max(product_id),
       list_sum([UNPACK(count(*) - count(COLUMNS(*)))])::BIGINT
FROM sales_product
UNION ALL
SELECT 'product_subcategory', count(*), min(subcategory_id), max(subcategory_id),
       list_sum([UNPACK(count(*) - count(COLUMNS(*)))])::BIGINT
FROM product_subcategory
UNION ALL
SELECT 'product_category', count(*), min(category_id), max(category_id),
       list_sum([UNPACK(count(*) - count(COLUMNS(*)))])::BIGINT
FROM product_category
UNION ALL
SELECT 'sales_territory', count(*), min(territory_id), max(territory_id),
       list_sum([UNPACK(count(*) - count(COLUMNS(*)))])::BIGINT
FROM sales_territory
