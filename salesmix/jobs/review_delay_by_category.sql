-- uses: project_detail, sales_detail
-- Reviews of each category's orders and how many days after delivery they were written.
WITH delivery AS (
    SELECT order_id, min(CASE WHEN regexp_full_match(trim(order_delivered_customer_date, e' \t\n\x0b\f\r'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(replace(trim(order_delivered_customer_date, e' \t\n\x0b\f\r'), 'T', ' ') AS TIMESTAMP) END) AS delivered
    FROM ods_orders GROUP BY order_id
),
held AS (SELECT DISTINCT category_name_en, order_id FROM sales_detail),
delays AS (
    SELECT h.category_name_en, r.review_id,
        date_diff('second', d.delivered, CASE WHEN regexp_full_match(trim(r.review_creation_date, e' \t\n\x0b\f\r'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(replace(trim(r.review_creation_date, e' \t\n\x0b\f\r'), 'T', ' ') AS TIMESTAMP) END) AS delay
    FROM held h LEFT JOIN ods_order_reviews r ON r.order_id = h.order_id LEFT JOIN delivery d ON d.order_id = r.order_id
)
SELECT category_name_en, count(review_id) AS review_count, count(delay) AS timed_reviews,
    count(*) FILTER (delay < 0) AS early_reviews, avg(delay) / 86400.0 AS average_delay_days
FROM delays GROUP BY category_name_en
