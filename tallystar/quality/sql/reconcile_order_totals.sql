WITH per_order AS (
    SELECT sales_order_id, count(*) AS n, round(sum(amount), 4)::DECIMAL(38, 4) AS line_sum
    FROM lines
    GROUP BY ALL
)
SELECT sales_order_id,
       CASE WHEN sub_total IS NULL THEN 'no_header' WHEN n IS NULL THEN 'no_lines'
            ELSE 'mismatch' END AS problem,
       sub_total, coalesce(n, 0) AS line_count, line_sum, sub_total - line_sum AS difference
FROM order_header FULL JOIN per_order USING (sales_order_id)
WHERE sub_total IS DISTINCT FROM line_sum
