SELECT year(order_date)::INT AS order_year, special_offer_id, count(*) AS sales_count,
       count(DISTINCT sales_order_id) AS order_count,
       sum(unit_price * order_qty)::DECIMAL(38, 6) AS gross_sales,
       gross_sales - sum(amount) AS discount_amount, sum(amount) AS total_sales,
       discount_amount::DOUBLE / nullif(gross_sales, 0)::DOUBLE AS discount_rate
FROM sales
GROUP BY order_year, special_offer_id
