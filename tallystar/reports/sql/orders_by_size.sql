SELECT line_count, count(*) AS order_count
FROM (SELECT count(*) AS line_count FROM order_detail GROUP BY sales_order_id)
GROUP BY ALL
