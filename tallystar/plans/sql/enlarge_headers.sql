WITH enlarged AS (
    SELECT * FROM order_header
    UNION ALL BY NAME
    SELECT h.* REPLACE (
        clone_id AS sales_order_id,
        order_date + shift AS order_date,
        due_date + shift AS due_date,
        ship_date + shift AS ship_date,
        modified_date + shift AS modified_date,
        h.sales_order_id::TEXT AS comment,
        (md5('42:sales_order_id')[:16] || lpad(hex(clone_id), 16, '0'))::UUID::TEXT AS rowguid
    )
    FROM order_header h JOIN clones c ON c.sales_order_id = h.sales_order_id
)
SELECT sales_order_id, revision_number, order_date, due_date, ship_date, status, online_order_flag,
       'SO' || sales_order_id AS sales_order_number, purchase_order_number, account_number,
       customer_id, sales_person_id, territory_id, bill_to_address_id, ship_to_address_id,
       ship_method_id, credit_card_id, credit_card_approval_code, currency_rate_id, sub_total,
       tax_amt, freight, (sub_total + tax_amt + freight)::DECIMAL(19, 4) AS total_due, comment,
       rowguid, modified_date
FROM enlarged
