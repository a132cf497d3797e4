SELECT 'SO' || sales_order_id AS invoice_number, customer_id AS debtor_id,
       order_date::DATE AS invoice_date, sub_total + freight AS net_amount, tax_amt AS tax_amount,
       (sub_total + tax_amt + freight)::DECIMAL(19, 4) AS gross_amount
FROM order_header
