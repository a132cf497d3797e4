WITH ranked AS (
    SELECT year(order_date)::INT AS order_year, sales_person_id, count(*) AS order_count,
           count(DISTINCT customer_id) AS customer_count, sum(sub_total) AS total_sub_total,
           rank() OVER (PARTITION BY order_year ORDER BY sum(sub_total) DESC)::INT AS sales_rank
    FROM order_header
    WHERE sales_person_id IS NOT NULL
    GROUP BY order_year, sales_person_id
)
SELECT this.*, earlier.sales_rank AS prior_year_rank
FROM ranked this
LEFT JOIN ranked earlier
    ON earlier.sales_person_id = this.sales_person_id AND earlier.order_year = this.order_year - 1
