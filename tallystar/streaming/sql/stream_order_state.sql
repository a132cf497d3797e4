SELECT sales_order_id, change_id AS last_change_id, change_count, status, ship_date,
       coalesce(sub_total + tax_amt + freight, 0)::DECIMAL(19, 4) AS total_due,
       change_type = 'D' AS is_deleted
FROM last_header_changes
JOIN (SELECT sales_order_id, count(*) AS change_count FROM header_changes GROUP BY ALL)
    USING (sales_order_id)
