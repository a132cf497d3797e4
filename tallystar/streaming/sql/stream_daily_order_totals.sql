SELECT changed_at::DATE AS entry_day, territory_id, count(*) AS insert_count,
       sum(coalesce(sub_total + tax_amt + freight, 0)) AS total_due,
       count(*) FILTER (received_at::DATE > changed_at::DATE) AS late_count
FROM header_changes
WHERE change_type = 'I'
GROUP BY ALL
