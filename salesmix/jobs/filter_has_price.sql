-- Lines whose price text is a number, with the price typed; line number kept as text.
WITH t AS (
    SELECT order_id, order_item_id,
           CASE WHEN regexp_full_match(regexp_replace(price, '^\s+|\s+$', '', 'g'),
                                       '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price
    FROM ods_order_items
)
SELECT * FROM t WHERE price IS NOT NULL
