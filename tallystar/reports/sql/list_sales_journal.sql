SELECT order_date, sales_order_detail_id, amount AS sales_amount,
       row_number() OVER (ORDER BY order_date, sales_order_detail_id) AS entry_number
FROM sales
