SELECT row_number() OVER (ORDER BY sub_total + tax_amt + freight DESC, sales_order_id)::INT
           AS order_rank,
       sales_order_id, 'SO' || sales_order_id AS sales_order_number, customer_id, order_date,
       (sub_total + tax_amt + freight)::DECIMAL(19, 4) AS total_due
FROM order_header
QUALIFY order_rank <= 100
