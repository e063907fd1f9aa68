-- Each order row's purchase time as a zoneless timestamp; other text is NULL.
WITH t AS (SELECT order_id, regexp_replace(order_purchase_timestamp, '^\s+|\s+$', '', 'g') AS t FROM ods_orders)
SELECT order_id,
       CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
            THEN TRY_CAST(replace(t, 'T', ' ') AS TIMESTAMP) END AS order_purchase_ts
FROM t
