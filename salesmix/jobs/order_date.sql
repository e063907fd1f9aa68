-- uses: parse_purchase_ts
-- Each order row's purchase date.
SELECT order_id, CAST(order_purchase_ts AS DATE) AS order_date FROM parse_purchase_ts
