WITH RECURSIVE uses AS (SELECT DISTINCT customer_id, credit_card_id FROM order_header),
links AS (
    SELECT DISTINCT a.customer_id AS reached, b.customer_id AS neighbour
    FROM uses a JOIN uses b USING (credit_card_id)
),
reach AS (
    SELECT customer_id, customer_id AS reached FROM uses
    UNION
    SELECT customer_id, neighbour FROM reach JOIN links USING (reached)
)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
