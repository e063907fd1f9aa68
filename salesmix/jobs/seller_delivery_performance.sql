-- uses: detail_order_facts
-- Delivered lines, late lines and average days from purchase to delivery per seller, with its revenue rank.
WITH timed AS (
    SELECT seller_id, price, order_purchase_ts,
        CASE WHEN regexp_full_match(trim(order_delivered_customer_date, e' \t\n\x0b\f\r'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(replace(trim(order_delivered_customer_date, e' \t\n\x0b\f\r'), 'T', ' ') AS TIMESTAMP) END AS delivered,
        CASE WHEN regexp_full_match(trim(order_estimated_delivery_date, e' \t\n\x0b\f\r'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(replace(trim(order_estimated_delivery_date, e' \t\n\x0b\f\r'), 'T', ' ') AS TIMESTAMP) END AS estimated
    FROM detail_order_facts
),
sellers AS (
    SELECT seller_id, round(sum(CAST(price AS DECIMAL(38,12))), 2) AS revenue, count(delivered) AS delivered_lines,
        count(*) FILTER (CAST(delivered AS DATE) > CAST(estimated AS DATE)) AS late_lines,
        avg(date_diff('second', order_purchase_ts, delivered)) / 86400.0 AS average_delivery_days
    FROM timed GROUP BY seller_id
)
SELECT seller_id, delivered_lines, late_lines, average_delivery_days,
    CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, seller_id NULLS LAST) AS INTEGER) AS sales_amount_rank
FROM sellers
