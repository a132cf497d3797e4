WITH totals AS (
    SELECT year(order_date)::INT AS order_year, category, product_id, product_name,
           sum(amount) AS total_sales
    FROM sales JOIN products USING (product_id)
    GROUP BY ALL
)
SELECT order_year, category,
       row_number() OVER (w ORDER BY total_sales DESC, product_id)::INT AS sales_rank,
       product_id, product_name, total_sales,
       total_sales::DOUBLE / nullif(sum(total_sales) OVER w, 0)::DOUBLE AS category_share
FROM totals
WINDOW w AS (PARTITION BY order_year, category)
QUALIFY sales_rank <= 10
