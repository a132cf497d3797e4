WITH split AS (SELECT *, string_split(line_text, '|') AS f FROM order_detail_export),
screened AS (
    SELECT *,
           [if(regexp_full_match(x, '-?[0-9]+'), x, NULL) FOR x IN f] AS whole,
           [if(regexp_full_match(x, '-?[0-9]+(\.[0-9]{1,4})?'), x, NULL) FOR x IN f] AS money,
           regexp_full_match(f[9], '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}')
               AS is_guid,
           regexp_full_match(f[10], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?')
               AND f[10] >= '1753' AS is_time
    FROM split
),
typed AS (
    SELECT export_line_id,
           coalesce(line_text, '') = '' OR starts_with(line_text, 'sales_order_id|') AS skipped,
           {
               sales_order_id: TRY_CAST(whole[1] AS BIGINT),
               sales_order_detail_id: TRY_CAST(whole[2] AS BIGINT),
               carrier_tracking_number: nullif(f[3], ''),
               order_qty: TRY_CAST(whole[4] AS SMALLINT),
               product_id: TRY_CAST(whole[5] AS BIGINT),
               special_offer_id: TRY_CAST(whole[6] AS BIGINT),
               unit_price: TRY_CAST(money[7] AS DECIMAL(19, 4)),
               unit_price_discount: TRY_CAST(money[8] AS DECIMAL(19, 4)),
               rowguid: if(is_guid, lower(f[9]), NULL),
               modified_date: if(is_time, TRY_CAST(f[10] AS TIMESTAMP), NULL)
           } AS line,
           f
    FROM screened
),
judged AS (
    SELECT *,
           CASE WHEN skipped THEN NULL
                WHEN len(f) <> 10 THEN 'field_count'
                WHEN line.sales_order_id IS NULL THEN 'sales_order_id'
                WHEN line.sales_order_detail_id IS NULL THEN 'sales_order_detail_id'
                WHEN length(f[3]) > 25 THEN 'carrier_tracking_number'
                WHEN line.order_qty IS NULL THEN 'order_qty'
                WHEN line.product_id IS NULL THEN 'product_id'
                WHEN line.special_offer_id IS NULL THEN 'special_offer_id'
                WHEN line.unit_price IS NULL THEN 'unit_price'
                WHEN line.unit_price_discount IS NULL THEN 'unit_price_discount'
                WHEN line.rowguid IS NULL THEN 'rowguid'
                WHEN line.modified_date IS NULL THEN 'modified_date' END AS reason
    FROM typed
)
SELECT export_line_id,
       CASE WHEN skipped THEN 'skipped' WHEN reason IS NULL THEN 'loaded'
            ELSE 'rejected' END AS outcome,
       reason,
       unnest(if(NOT skipped AND reason IS NULL, line, NULL))
FROM judged
