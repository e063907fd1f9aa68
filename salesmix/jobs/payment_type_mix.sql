-- Payments, distinct orders and exact paid value per payment type (as stored), with shares of the value.
WITH t AS (
    SELECT payment_type, order_id,
           CASE WHEN regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(v AS DOUBLE) END AS value
    FROM (SELECT *, regexp_replace(payment_value, '^\s+|\s+$', '', 'g') AS v FROM ods_order_payments)
),
g AS (
    SELECT payment_type, count(*) AS payment_count, count(DISTINCT order_id) AS order_count,
           round(sum(CAST(value AS DECIMAL(38,12))), 2) AS value
    FROM t GROUP BY payment_type
),
c AS (SELECT *, CAST(value * 100 AS HUGEINT) AS cents FROM g),
tot AS (SELECT sum(cents) AS tc FROM c)
SELECT payment_type, CAST(payment_count AS BIGINT) AS payment_count, CAST(order_count AS BIGINT) AS order_count,
       CAST(value AS DOUBLE) AS payment_value,
       CAST(CASE WHEN tot.tc <> 0 THEN
           (CASE WHEN (c.cents < 0) <> (tot.tc < 0) THEN -1 ELSE 1 END)
           * ((20000 * abs(c.cents) + abs(tot.tc)) // (2 * abs(tot.tc))) / 100.0 END AS DOUBLE) AS value_ratio
FROM c, tot
