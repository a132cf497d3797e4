WITH cells AS (
    SELECT 'order_header' AS table_name, *
    FROM (SELECT COLUMNS(*)::TEXT FROM order_header)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_detail', *
    FROM (SELECT COLUMNS(*)::TEXT FROM order_detail)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
frequencies AS (SELECT *, count(*) AS n FROM cells GROUP BY ALL)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count,
       sum(if(cell IS NULL, n, 0))::BIGINT AS null_count,
       count(cell) AS distinct_count,
       max(if(cell IS NULL, 0, n)) AS top_count,
       max(length(cell)::INT) FILTER (column_name IN (
           'purchase_order_number', 'account_number', 'credit_card_approval_code', 'comment',
           'rowguid', 'carrier_tracking_number'
       )) AS max_length
FROM frequencies
GROUP BY ALL
