WITH states AS (
    SELECT n.sales_order_detail_id, o.rowguid IS NOT NULL AS was, n.change_type <> 'D' AS stays,
           concat_ws(
               ',',
               if(o.sales_order_id IS DISTINCT FROM n.sales_order_id, 'sales_order_id', NULL),
               if(o.carrier_tracking_number IS DISTINCT FROM n.carrier_tracking_number,
                  'carrier_tracking_number', NULL),
               if(o.order_qty IS DISTINCT FROM n.order_qty, 'order_qty', NULL),
               if(o.product_id IS DISTINCT FROM n.product_id, 'product_id', NULL),
               if(o.special_offer_id IS DISTINCT FROM n.special_offer_id, 'special_offer_id', NULL),
               if(o.unit_price IS DISTINCT FROM n.unit_price, 'unit_price', NULL),
               if(o.unit_price_discount IS DISTINCT FROM n.unit_price_discount,
                  'unit_price_discount', NULL),
               if(o.rowguid IS DISTINCT FROM n.rowguid, 'rowguid', NULL),
               if(o.modified_date IS DISTINCT FROM n.modified_date, 'modified_date', NULL)
           ) AS differing,
           if(stays, n.amount, 0) - coalesce(o.amount, 0) AS amount_change
    FROM last_line_changes n LEFT JOIN lines o USING (sales_order_detail_id)
)
SELECT sales_order_detail_id,
       CASE WHEN NOT was THEN 'added' WHEN NOT stays THEN 'removed'
            ELSE 'changed' END AS difference,
       if(was AND stays, differing, NULL) AS changed_columns, amount_change
FROM states
WHERE was <> stays OR (was AND differing <> '')
