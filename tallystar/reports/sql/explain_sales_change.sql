WITH sold AS (
    SELECT floor(order_date_key / 10000)::INT AS year, category, product_id, sales_amount, order_qty
    FROM stored_fact_sales JOIN stored_dim_product USING (product_id)
    WHERE sales_amount IS NOT NULL
),
paired AS (
    SELECT year, category, product_id, sum(s) AS s, sum(q) AS q, sum(s0) AS s0, sum(q0) AS q0
    FROM (
        SELECT year, category, product_id, sales_amount AS s, order_qty AS q, 0 AS s0, 0 AS q0
        FROM sold
        UNION ALL
        SELECT year + 1, category, product_id, 0, 0, sales_amount, order_qty FROM sold
    )
    WHERE year > (SELECT min(year) FROM sold) AND year <= (SELECT max(year) FROM sold)
    GROUP BY ALL
),
in_millionths AS (SELECT *, (q - q0) * (s0 * 1000000)::HUGEINT AS scaled FROM paired),
split AS (
    SELECT *,
           CASE WHEN q > 0 AND q0 > 0 THEN
               (sign(scaled) * ((2 * abs(scaled) + q0) // (2 * q0)))::DECIMAL(31, 0) * 0.000001
           END AS volume
    FROM in_millionths
)
SELECT year AS order_year, category, sum(s0) AS prior_year_sales, sum(s) AS total_sales,
       coalesce(sum(volume), 0) AS volume_effect,
       coalesce(sum(s - s0 - volume), 0) AS price_effect,
       coalesce(sum(s - s0) FILTER (volume IS NULL), 0) AS assortment_effect
FROM split
GROUP BY ALL
