WITH found AS (
    SELECT 'customer' AS lookup_name, customer_id AS lookup_id, *
    FROM order_header SEMI JOIN report_request USING (customer_id)
    UNION ALL
    SELECT 'sales_person', sales_person_id, *
    FROM order_header SEMI JOIN report_request USING (sales_person_id)
)
SELECT lookup_name, sales_order_id, lookup_id, 'SO' || sales_order_id AS sales_order_number,
       order_date, (sub_total + tax_amt + freight)::DECIMAL(19, 4) AS total_due
FROM found
