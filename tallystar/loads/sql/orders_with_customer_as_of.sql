SELECT o.change_id, o.sales_order_id, o.customer_id, o.order_date,
       CASE WHEN c.change_type = 'D' THEN 'deleted' WHEN c.change_id IS NOT NULL THEN 'feed'
            WHEN s.customer_id IS NOT NULL AND o.order_date IS NOT NULL THEN 'snapshot'
            ELSE 'none' END AS matched_from,
       CASE matched_from WHEN 'feed' THEN c.segment WHEN 'snapshot' THEN s.segment END AS segment,
       CASE matched_from WHEN 'feed' THEN c.territory_id
                         WHEN 'snapshot' THEN s.territory_id END AS home_territory_id
FROM header_changes o
LEFT JOIN sales_customer s ON s.customer_id = o.customer_id
LEFT JOIN sales_customer_feed c ON c.customer_id = o.customer_id AND c.changed_at <= o.order_date
WHERE o.change_type = 'I'
WINDOW latest_first AS (PARTITION BY o.change_id ORDER BY c.changed_at DESC, c.change_id DESC)
QUALIFY row_number() OVER latest_first = 1
