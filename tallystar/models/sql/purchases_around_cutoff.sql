SELECT DISTINCT customer_id, product_id, order_date_key < 20200701 AS is_before_cutoff FROM sales
