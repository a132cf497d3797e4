WITH totals AS (
    SELECT customer_id, sum(sub_total) AS total FROM order_header GROUP BY ALL HAVING total > 0
),
ranked AS (
    SELECT *, row_number() OVER w AS sales_rank, sum(total) OVER w AS through,
           sum(total) OVER () AS overall
    FROM totals
    WINDOW w AS (ORDER BY total DESC, customer_id)
)
SELECT customer_id, total AS total_sub_total, sales_rank,
       through::DOUBLE / overall::DOUBLE AS cumulative_share,
       CASE WHEN (through - total) * 100 < overall * 80 THEN 'A'
            WHEN (through - total) * 100 < overall * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
