SELECT received_at::DATE AS received_day, count(*) AS row_count, count(unit_price) AS priced_count
FROM order_detail_feed
GROUP BY ALL
