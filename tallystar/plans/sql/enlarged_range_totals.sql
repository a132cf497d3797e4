WITH enlarged AS (
    SELECT product_id, amount, order_date FROM sales
    UNION ALL
    SELECT product_id, amount, order_date + shift FROM sales JOIN clones USING (sales_order_id)
)
SELECT range_name, (SELECT count(*) FROM enlarged) AS stored_rows, sum(amount) AS total_sales,
       count(*) AS sales_count
FROM enlarged
JOIN products USING (product_id)
JOIN (VALUES ('wide', 20100101, 20201231), ('narrow', 20200301, 20200331)) r(range_name, low, high)
    ON strftime(order_date, '%Y%m%d')::INT BETWEEN low AND high
GROUP BY range_name
