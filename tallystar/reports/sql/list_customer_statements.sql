SELECT customer_id, 'SO' || sales_order_id AS sales_order_number,
       (sub_total + tax_amt + freight)::DECIMAL(19, 4) AS total_due
FROM order_header
ORDER BY customer_id, order_date, sales_order_id
