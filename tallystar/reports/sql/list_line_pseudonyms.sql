SELECT sales_order_detail_id, md5('42:' || sales_order_detail_id)::UUID::TEXT AS new_rowguid
FROM order_detail
