SELECT territory_id, status, count(*) AS order_count,
       sum(sub_total + tax_amt + freight) AS total_due
FROM order_header
GROUP BY ALL
