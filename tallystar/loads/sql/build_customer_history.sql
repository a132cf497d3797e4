WITH states AS (
    SELECT customer_id, NULL AS valid_from, true AS present, segment, territory_id
    FROM sales_customer
    UNION ALL
    SELECT DISTINCT customer_id, changed_at, change_type <> 'D',
           if(change_type <> 'D', segment, NULL), if(change_type <> 'D', territory_id, NULL)
    FROM sales_customer_feed WHERE customer_id IS NOT NULL
    QUALIFY change_id = max(change_id) OVER (PARTITION BY customer_id, changed_at)
),
starts AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
    QUALIFY present IS DISTINCT FROM lag(present) OVER w
         OR segment IS DISTINCT FROM lag(segment) OVER w
         OR territory_id IS DISTINCT FROM lag(territory_id) OVER w
)
SELECT customer_id, (sum(present::INT) OVER w)::INT AS version_number, segment, territory_id,
       valid_from, lead(valid_from) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
QUALIFY present
