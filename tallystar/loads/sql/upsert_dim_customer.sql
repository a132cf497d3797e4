WITH changed AS (
    SELECT DISTINCT *, min(change_id) OVER (PARTITION BY customer_id) AS first_change_id
    FROM sales_customer_feed WHERE customer_id IS NOT NULL
    QUALIFY change_id = max(change_id) OVER (PARTITION BY customer_id)
)
SELECT coalesce(s.customer_id, c.customer_id) AS customer_id,
       row_number() OVER (ORDER BY s.customer_id NULLS LAST, first_change_id) AS customer_key,
       if(change_id IS NULL, s.customer_name, c.customer_name) AS customer_name,
       if(change_id IS NULL, s.segment, c.segment) AS segment,
       if(change_id IS NULL, s.territory_id, c.territory_id) AS territory_id,
       change_type IS NOT DISTINCT FROM 'D' AS is_deleted
FROM sales_customer s FULL JOIN changed c ON c.customer_id = s.customer_id
