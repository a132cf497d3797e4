SELECT product_id, count(*) AS sales_count, coalesce(sum(order_qty), 0)::BIGINT AS units,
       sum(amount) AS total_sales
FROM current_lines
GROUP BY ALL
