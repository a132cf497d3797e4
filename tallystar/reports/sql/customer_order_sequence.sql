WITH orders AS (
    SELECT *, order_date::DATE AS day, sub_total + tax_amt + freight AS due FROM order_header
)
SELECT sales_order_id, customer_id, row_number() OVER in_sequence AS order_sequence,
       (day - lag(day) OVER in_sequence)::INT AS days_since_previous,
       sum(due) OVER in_sequence AS running_total,
       running_total - coalesce(sum(due) OVER over_a_year_ago, 0) AS total_365_days
FROM orders
WINDOW in_sequence AS (PARTITION BY customer_id ORDER BY order_date, sales_order_id),
       over_a_year_ago AS (
           PARTITION BY customer_id ORDER BY day
           RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 365 DAYS PRECEDING
       )
