WITH cells AS (
    SELECT unnest(['product_id', 'customer_id', 'territory_id', 'order_date_key']) AS key_name,
           unnest([product_id, customer_id, territory_id, order_date_key]) AS key_value,
           count(*) OVER () AS fact_rows
    FROM sales
)
SELECT key_name, key_value, count(*) AS approx_rows, fact_rows
FROM cells
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) * 100 >= fact_rows
