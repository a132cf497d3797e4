SELECT change_id, sales_order_id,
       coalesce(sub_total + tax_amt + freight, 0)::DECIMAL(19, 4) AS total_due
FROM header_changes
