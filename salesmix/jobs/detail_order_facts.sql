-- Surviving detail lines with their seller, their order's customer and delivery times (as text).
WITH items AS (
    SELECT order_id, product_id, seller_id,
           regexp_replace(price, '^\s+|\s+$', '', 'g') AS p,
           regexp_replace(freight_value, '^\s+|\s+$', '', 'g') AS f
    FROM ods_order_items
),
orders AS (
    SELECT order_id, customer_id, order_delivered_customer_date, order_estimated_delivery_date,
           regexp_replace(order_purchase_timestamp, '^\s+|\s+$', '', 'g') AS t
    FROM ods_orders
),
products AS (
    SELECT p.product_id, p.product_category_name AS category_name_pt,
           coalesce(nullif(t.product_category_name_english, ''), p.product_category_name) AS category_name_en
    FROM ods_products p
    LEFT JOIN ods_product_category_translation t ON p.product_category_name = t.product_category_name
),
typed AS (
    SELECT i.order_id, i.product_id, i.seller_id, pr.category_name_pt, pr.category_name_en, o.customer_id,
           o.order_delivered_customer_date, o.order_estimated_delivery_date,
           CASE WHEN regexp_full_match(o.t, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
                THEN TRY_CAST(replace(o.t, 'T', ' ') AS TIMESTAMP) END AS order_purchase_ts,
           CASE WHEN regexp_full_match(i.p, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(i.p AS DOUBLE) END AS price,
           CASE WHEN regexp_full_match(i.f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(i.f AS DOUBLE) END AS freight_value
    FROM items i
    LEFT JOIN products pr ON i.product_id = pr.product_id
    LEFT JOIN orders o ON i.order_id = o.order_id
)
SELECT *, CAST(order_purchase_ts AS DATE) AS order_date
FROM typed
WHERE category_name_pt IS NOT NULL AND category_name_pt <> '' AND price IS NOT NULL
