SELECT sales_order_id, (due_date::DATE - order_date::DATE)::INT AS term_days,
       ship_date + to_days(term_days) AS payable_at
FROM order_header
