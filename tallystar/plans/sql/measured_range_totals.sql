SELECT range_name, sum(amount) AS total_sales, count(*) AS sales_count
FROM sales
JOIN products USING (product_id)
JOIN (VALUES ('wide', 20100101, 20201231), ('narrow', 20200301, 20200331)) r(range_name, low, high)
    ON order_date_key BETWEEN low AND high
GROUP BY ALL
