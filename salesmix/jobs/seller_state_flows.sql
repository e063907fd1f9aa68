-- uses: detail_order_facts
-- Units, exact revenue and distinct orders per seller state and customer state, with shares of all revenue.
WITH l AS (
    SELECT d.order_id, d.price, s.seller_state, c.customer_state
    FROM detail_order_facts d
    LEFT JOIN ods_sellers s ON d.seller_id = s.seller_id
    LEFT JOIN ods_customers c ON d.customer_id = c.customer_id
),
g AS (
    SELECT seller_state, customer_state, count(*) AS sales_quantity,
           round(sum(CAST(price AS DECIMAL(38,12))), 2) AS amt, count(DISTINCT order_id) AS order_count
    FROM l GROUP BY seller_state, customer_state
),
c AS (SELECT *, CAST(amt * 100 AS HUGEINT) AS cents FROM g),
t AS (SELECT sum(cents) AS tc FROM c)
SELECT seller_state, customer_state, sales_quantity, CAST(amt AS DOUBLE) AS sales_amount, order_count,
       CAST(CASE WHEN t.tc <> 0 THEN
           (CASE WHEN (c.cents < 0) <> (t.tc < 0) THEN -1 ELSE 1 END)
           * ((20000 * abs(c.cents) + abs(t.tc)) // (2 * abs(t.tc))) / 100.0 END AS DOUBLE) AS revenue_share
FROM c, t
