-- uses: detail_order_facts
-- The share report per customer state (as stored; NULL for lines without an order or customer).
WITH l AS (
    SELECT d.*, c.customer_state FROM detail_order_facts d LEFT JOIN ods_customers c ON d.customer_id = c.customer_id
),
summary AS (
    SELECT customer_state, count(*) AS sales_quantity,
        round(sum(CAST(price AS DECIMAL(38,12))), 2) AS amt,
        round(sum(CAST(price AS DECIMAL(38,12)) + coalesce(CAST(freight_value AS DECIMAL(38,12)), 0)), 2) AS amtf,
        count(DISTINCT order_id) AS order_count, count(DISTINCT product_id) AS product_count
    FROM l GROUP BY customer_state
),
s AS (SELECT *, CAST(amt * 100 AS HUGEINT) AS cents FROM summary),
t AS (SELECT CAST(sum(sales_quantity) AS HUGEINT) AS tq, sum(cents) AS tc FROM s),
r AS (
    SELECT s.*,
        CASE WHEN t.tq <> 0 THEN ((20000 * abs(s.sales_quantity) + abs(t.tq)) // (2 * abs(t.tq))) / 100.0 END AS quantity_ratio,
        CASE WHEN t.tc <> 0 THEN
            (CASE WHEN (s.cents < 0) <> (t.tc < 0) THEN -1 ELSE 1 END)
            * ((20000 * abs(s.cents) + abs(t.tc)) // (2 * abs(t.tc))) / 100.0 END AS sales_amount_ratio,
        CAST(row_number() OVER (ORDER BY s.amt DESC NULLS LAST, s.customer_state ASC NULLS LAST) AS INTEGER) AS sales_amount_rank
    FROM s, t
)
SELECT customer_state, sales_quantity, CAST(amt AS DOUBLE) AS sales_amount, CAST(amtf AS DOUBLE) AS sales_amount_with_freight,
    order_count, product_count, CAST(quantity_ratio AS DOUBLE) AS quantity_ratio,
    CAST(sales_amount_ratio AS DOUBLE) AS sales_amount_ratio, sales_amount_rank,
    CASE WHEN sales_amount_rank <= 10 THEN 'core' WHEN sales_amount_rank <= 30 THEN 'support' ELSE 'weak' END AS category_type_code
FROM r
