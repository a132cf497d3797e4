WITH report AS (
    SELECT category, subcategory, sum(amount) AS total_sales, count(*) AS sales_count
    FROM sales JOIN products USING (product_id)
    WHERE order_date_key BETWEEN 20100101 AND 20201231
    GROUP BY ALL
)
SELECT unnest(['unordered', 'clustered', 'covering', 'primary_key']) AS layout, * FROM report
