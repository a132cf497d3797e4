WITH lines AS (
    SELECT *,
           (round(unit_price::DECIMAL(24, 4) * (1 - unit_price_discount), 6) * order_qty)
               ::DECIMAL(38, 6) AS amount
    FROM order_detail
),
sales AS (
    SELECT l.*, h.* EXCLUDE (sales_order_id, rowguid, modified_date),
           strftime(h.order_date, '%Y%m%d')::INT AS order_date_key
    FROM lines l JOIN order_header h USING (sales_order_id)
),
products AS (
    SELECT product_id, product_name, category, subcategory
    FROM sales_product
    LEFT JOIN product_subcategory USING (subcategory_id)
    LEFT JOIN product_category USING (category_id)
),
calendar AS (
    SELECT unnest(generate_series(min(order_date)::DATE, max(order_date)::DATE, INTERVAL 1 DAY))
               ::DATE AS day
    FROM order_header
),
header_changes AS (SELECT DISTINCT * FROM order_header_feed),
line_changes AS (
    SELECT DISTINCT *,
           coalesce(round(unit_price::DECIMAL(24, 4) * (1 - unit_price_discount), 6) * order_qty, 0)
               ::DECIMAL(38, 6) AS amount
    FROM order_detail_feed
),
last_header_changes AS (
    SELECT * FROM header_changes WHERE sales_order_id IS NOT NULL
    QUALIFY change_id = max(change_id) OVER (PARTITION BY sales_order_id)
),
last_line_changes AS (
    SELECT * FROM line_changes WHERE sales_order_detail_id IS NOT NULL
    QUALIFY change_id = max(change_id) OVER (PARTITION BY sales_order_detail_id)
),
current_headers AS (
    SELECT * FROM order_header ANTI JOIN last_header_changes USING (sales_order_id)
    UNION ALL BY NAME
    SELECT * FROM last_header_changes WHERE change_type <> 'D'
),
current_lines AS (
    SELECT * FROM lines ANTI JOIN last_line_changes USING (sales_order_detail_id)
    UNION ALL BY NAME
    SELECT * FROM last_line_changes WHERE change_type <> 'D'
),
offsets AS (
    SELECT DISTINCT n::INT AS days
    FROM (SELECT draw, unnest(range(1000)) AS n FROM range(4) AS draws(draw))
    QUALIFY row_number() OVER (PARTITION BY draw ORDER BY md5('42:' || draw || ':' || n) DESC) <= 10
),
clones AS (
    SELECT sales_order_id, to_days(days) AS shift,
           max(sales_order_id) OVER ()
               + row_number() OVER (ORDER BY order_date + to_days(days), days, sales_order_id)
               AS clone_id
    FROM (SELECT *, unnest((SELECT list(days) FROM offsets)) AS days FROM order_header)
)
