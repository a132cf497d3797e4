WITH orders AS (
    SELECT *, coalesce(ship_date, (SELECT max(changed_at) FROM order_header_feed)) AS reached
    FROM last_header_changes
    WHERE change_type <> 'D' AND coalesce(status, 0) NOT IN (4, 6)
)
SELECT sales_order_id, if(ship_date IS NULL, 'overdue', 'shipped_late') AS alert, customer_id,
       due_date, (epoch_us(reached) - epoch_us(due_date)) // 3600000000 AS hours_late
FROM orders
WHERE reached > due_date
