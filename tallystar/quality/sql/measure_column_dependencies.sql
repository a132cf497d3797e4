WITH cells AS (
    SELECT sales_order_id, name, cell
    FROM (SELECT COLUMNS(*)::TEXT FROM order_header)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (
        customer_id, account_number, territory_id, sales_person_id, bill_to_address_id,
        credit_card_id
    ))
),
pairs AS (
    SELECT a.name AS determinant, b.name AS dependent, a.cell, count(a.cell) AS n
    FROM cells a JOIN cells b ON a.sales_order_id = b.sales_order_id AND a.name <> b.name
    GROUP BY a.name, b.name, a.cell, b.cell
),
per_value AS (
    SELECT determinant, dependent, cell, sum(n) AS total, max(n) AS kept, count(cell) AS partners
    FROM pairs
    GROUP BY ALL
)
SELECT determinant, dependent, sum(total)::BIGINT AS row_count, count(cell) AS value_count,
       count(*) FILTER (partners > 1) AS conflicting_values,
       sum(total - kept)::BIGINT AS exception_rows
FROM per_value
GROUP BY ALL
