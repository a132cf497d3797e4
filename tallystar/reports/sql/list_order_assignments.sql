SELECT sales_order_id, coalesce(sales_person_id, -1) AS sales_person_id,
       coalesce(territory_id, -1) AS territory_id
FROM order_header
