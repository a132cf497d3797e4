WITH cells AS (
    SELECT 'order_header_feed' AS table_name, change_id, column_name, is_null
    FROM (
        UNPIVOT (SELECT change_id, COLUMNS(* EXCLUDE change_id) IS NULL FROM header_changes)
        ON sales_order_id, revision_number, order_date, due_date, status, online_order_flag,
           customer_id, bill_to_address_id, ship_to_address_id, ship_method_id, sub_total, tax_amt,
           freight, rowguid, modified_date
        INTO NAME column_name VALUE is_null
    )
    UNION ALL
    SELECT 'order_detail_feed', change_id, column_name, is_null
    FROM (
        UNPIVOT (SELECT change_id, COLUMNS(* EXCLUDE change_id) IS NULL FROM line_changes)
        ON sales_order_detail_id, sales_order_id, order_qty, product_id, special_offer_id,
           unit_price, unit_price_discount, rowguid, modified_date
        INTO NAME column_name VALUE is_null
    )
)
SELECT table_name, column_name, count(*) AS change_count, count(*) FILTER (is_null) AS null_count,
       min(change_id) FILTER (is_null) AS first_change_id
FROM cells
GROUP BY ALL
