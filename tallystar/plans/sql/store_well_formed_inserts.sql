SELECT * EXCLUDE (change_id, change_type, changed_at, received_at)
         REPLACE (revision_number::SMALLINT AS revision_number, status::SMALLINT AS status)
FROM header_changes
WHERE change_type = 'I'
  AND COLUMNS([
      'sales_order_id', 'order_date', 'due_date', 'online_order_flag', 'customer_id',
      'bill_to_address_id', 'ship_to_address_id', 'ship_method_id', 'sub_total', 'tax_amt',
      'freight', 'modified_date'
  ]) IS NOT NULL
  AND revision_number BETWEEN 0 AND 255
  AND status BETWEEN 0 AND 255
  AND coalesce(length(credit_card_approval_code), 0) <= 15
  AND coalesce(length(comment), 0) <= 128
  AND regexp_full_match(rowguid, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}')
