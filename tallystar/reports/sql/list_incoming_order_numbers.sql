SELECT change_id, change_type,
       coalesce('SO' || sales_order_id, '*** ERROR ***') AS sales_order_number
FROM header_changes
