-- uses: detail_order_facts
-- Revenue per category and cohort month (a person's earliest purchase month), with the revenue of later months.
WITH parsed AS (
    SELECT o.customer_id,
           strftime(CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
                         THEN TRY_CAST(replace(t, 'T', ' ') AS TIMESTAMP) END, '%Y-%m') AS month
    FROM (SELECT *, regexp_replace(order_purchase_timestamp, '^\s+|\s+$', '', 'g') AS t FROM ods_orders) o
),
cohorts AS (
    SELECT c.customer_unique_id, min(p.month) AS cohort_month
    FROM parsed p JOIN ods_customers c ON p.customer_id = c.customer_id
    GROUP BY 1
),
l AS (
    SELECT d.category_name_en, d.price, k.cohort_month, strftime(d.order_date, '%Y-%m') AS line_month
    FROM detail_order_facts d
    LEFT JOIN ods_customers c ON d.customer_id = c.customer_id
    LEFT JOIN cohorts k ON c.customer_unique_id = k.customer_unique_id
),
g AS (
    SELECT category_name_en, cohort_month, count(*) AS sales_quantity,
           round(sum(CAST(price AS DECIMAL(38,12))), 2) AS revenue,
           coalesce(round(sum(CASE WHEN line_month > cohort_month THEN CAST(price AS DECIMAL(38,12)) END), 2), 0) AS ret
    FROM l GROUP BY 1, 2
),
c AS (SELECT *, CAST(revenue * 100 AS HUGEINT) AS rc, CAST(ret * 100 AS HUGEINT) AS pc FROM g)
SELECT category_name_en, cohort_month, CAST(sales_quantity AS BIGINT) AS sales_quantity,
       CAST(revenue AS DOUBLE) AS sales_amount, CAST(ret AS DOUBLE) AS returning_sales_amount,
       CAST(CASE WHEN rc <> 0 THEN
           (CASE WHEN (pc < 0) <> (rc < 0) THEN -1 ELSE 1 END) * ((20000 * abs(pc) + abs(rc)) // (2 * abs(rc))) / 100.0 END AS DOUBLE)
           AS returning_share
FROM c
