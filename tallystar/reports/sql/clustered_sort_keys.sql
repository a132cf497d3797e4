SELECT order_date_key, customer_id FROM sales
