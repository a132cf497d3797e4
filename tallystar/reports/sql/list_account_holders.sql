SELECT sales_order_id, TRY_CAST(digits AS BIGINT) AS account_holder_id,
       digits = customer_id::TEXT AS is_buyer
FROM (SELECT *, regexp_extract(account_number, '0*([0-9]+)$', 1) AS digits FROM order_header)
