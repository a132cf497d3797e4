WITH stored AS (
    SELECT 'header' AS kind, sales_order_id AS id, lower(rowguid) AS guid FROM order_header
    UNION ALL
    SELECT 'line', sales_order_detail_id, lower(rowguid) FROM order_detail
),
incoming AS (
    SELECT 'header' AS kind, sales_order_id AS id, lower(rowguid) AS guid, sales_order_id,
           revision_number IS NULL OR order_date IS NULL OR due_date IS NULL OR status IS NULL
               OR online_order_flag IS NULL OR customer_id IS NULL OR bill_to_address_id IS NULL
               OR ship_to_address_id IS NULL OR ship_method_id IS NULL OR sub_total IS NULL
               OR tax_amt IS NULL OR freight IS NULL OR modified_date IS NULL AS has_null,
           revision_number NOT BETWEEN 0 AND 255 OR status NOT BETWEEN 0 AND 255
               OR length(credit_card_approval_code) > 15 OR length(comment) > 128 AS beyond_limit
    FROM header_changes WHERE change_type = 'I'
    UNION ALL
    SELECT 'line', sales_order_detail_id, lower(rowguid), sales_order_id,
           order_qty IS NULL OR product_id IS NULL OR special_offer_id IS NULL
               OR unit_price IS NULL OR unit_price_discount IS NULL OR modified_date IS NULL,
           order_qty NOT BETWEEN -32768 AND 32767 OR length(carrier_tracking_number) > 25
    FROM line_changes WHERE change_type = 'I'
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY kind, id) AS id_uses,
           count(*) OVER (PARTITION BY kind, guid) AS guid_uses,
           regexp_full_match(guid, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}') AS is_guid
    FROM (SELECT * FROM incoming UNION ALL BY NAME SELECT * FROM stored)
),
judged AS (
    SELECT sales_order_id,
           CASE WHEN NOT bool_or(kind = 'header') THEN 'no_header'
                WHEN bool_or(has_null OR id IS NULL OR guid IS NULL) THEN 'null_value'
                WHEN bool_or(beyond_limit OR NOT is_guid) THEN 'out_of_domain'
                WHEN max(id_uses) > 1 THEN 'duplicate_id'
                WHEN max(guid_uses) > 1 THEN 'duplicate_guid' END AS reason,
           count(*) FILTER (kind = 'line') AS line_count
    FROM counted
    WHERE sales_order_id IS NOT NULL
    GROUP BY sales_order_id
)
SELECT sales_order_id, reason IS NULL AS accepted, reason, line_count FROM judged
