SELECT customer_id, customer_name, segment FROM sales_customer
