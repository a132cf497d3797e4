WITH verdicts AS (
    SELECT 'order_header_feed' AS table_name, change_id,
           unnest(['revision_number', 'status', 'credit_card_approval_code', 'comment', 'rowguid'])
               AS column_name,
           unnest([
               revision_number BETWEEN 0 AND 255,
               status BETWEEN 0 AND 255,
               length(credit_card_approval_code) <= 15,
               length(comment) <= 128,
               regexp_full_match(rowguid, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}')
           ]) AS fits
    FROM header_changes
    UNION ALL
    SELECT 'order_detail_feed', change_id,
           unnest(['order_qty', 'carrier_tracking_number', 'rowguid']),
           unnest([
               order_qty BETWEEN -32768 AND 32767,
               length(carrier_tracking_number) <= 25,
               regexp_full_match(rowguid, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}')
           ])
    FROM line_changes
)
SELECT table_name, column_name, count(fits) AS checked_count,
       count(*) FILTER (NOT fits) AS violation_count,
       min(change_id) FILTER (NOT fits) AS first_change_id
FROM verdicts
GROUP BY ALL
