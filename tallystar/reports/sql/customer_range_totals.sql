SELECT request_id, r.customer_id, count(DISTINCT sales_order_id) AS order_count,
       count(amount) AS sales_count, coalesce(sum(amount), 0) AS total_sales
FROM report_request r
LEFT JOIN sales s
    ON s.customer_id = r.customer_id
    AND order_date_key BETWEEN coalesce(from_date_key, 0) AND coalesce(to_date_key, 99999999)
WHERE r.customer_id IS NOT NULL
GROUP BY ALL
