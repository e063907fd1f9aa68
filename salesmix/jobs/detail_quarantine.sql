-- Pairings the detail drops, with the first reason that applies.
WITH paired AS (
    SELECT i.order_id, i.order_item_id, i.product_id, i.price AS price_text,
           p.product_id IS NOT NULL AS found, p.product_category_name AS cat
    FROM ods_order_items i
    LEFT JOIN ods_products p ON i.product_id = p.product_id
    LEFT JOIN ods_orders o ON i.order_id = o.order_id
),
reasoned AS (
    SELECT *,
        CASE WHEN NOT found THEN 'unknown_product'
             WHEN cat IS NULL OR cat = '' THEN 'no_category'
             WHEN price_text IS NULL
                  OR NOT regexp_full_match(regexp_replace(price_text, '^\s+|\s+$', '', 'g'),
                                           '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  OR TRY_CAST(regexp_replace(price_text, '^\s+|\s+$', '', 'g') AS DOUBLE) IS NULL
                  OR isinf(TRY_CAST(regexp_replace(price_text, '^\s+|\s+$', '', 'g') AS DOUBLE))
             THEN 'bad_price' END AS reason
    FROM paired
)
SELECT order_id, order_item_id, product_id, price_text, reason FROM reasoned WHERE reason IS NOT NULL
