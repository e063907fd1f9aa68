-- Order ids stored in two or more order rows: copies, distinct row variants, and order lines with that id.
WITH d AS (
    SELECT order_id, count(*) AS copies,
           count(DISTINCT (order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
                           order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date)) AS variants
    FROM ods_orders GROUP BY order_id HAVING count(*) >= 2
),
l AS (SELECT order_id, count(*) AS lines FROM ods_order_items WHERE order_id IN (SELECT order_id FROM d) GROUP BY order_id)
SELECT d.order_id, CAST(d.copies AS BIGINT) AS copies, CAST(d.variants AS BIGINT) AS variants,
       CAST(coalesce(l.lines, 0) AS BIGINT) AS lines
FROM d LEFT JOIN l ON d.order_id = l.order_id
