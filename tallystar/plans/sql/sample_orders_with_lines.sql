WITH drawn AS (
    SELECT sales_order_id,
           row_number() OVER (ORDER BY md5('42:' || sales_order_id) DESC, sales_order_id)
               AS draw_rank,
           customer_id, order_date
    FROM order_header
    QUALIFY draw_rank <= (count(*) OVER () + 99) // 100
)
SELECT drawn.*, count(amount) AS line_count, coalesce(sum(amount), 0) AS total_sales
FROM drawn LEFT JOIN lines USING (sales_order_id)
GROUP BY ALL
