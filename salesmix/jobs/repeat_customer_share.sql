-- uses: detail_order_facts
-- Per category, revenue and the revenue from people (customer_unique_id) with two or more distinct orders.
WITH po AS (
    SELECT o.order_id, c.customer_unique_id FROM ods_orders o JOIN ods_customers c ON o.customer_id = c.customer_id
),
rep AS (SELECT customer_unique_id FROM po GROUP BY 1 HAVING count(DISTINCT order_id) >= 2),
l AS (
    SELECT d.category_name_en, d.price, rep.customer_unique_id IS NOT NULL AS is_repeat
    FROM detail_order_facts d
    LEFT JOIN ods_customers c ON d.customer_id = c.customer_id
    LEFT JOIN rep ON c.customer_unique_id = rep.customer_unique_id
),
g AS (
    SELECT category_name_en,
           round(sum(CAST(price AS DECIMAL(38,12))), 2) AS revenue,
           coalesce(round(sum(CASE WHEN is_repeat THEN CAST(price AS DECIMAL(38,12)) END), 2), 0) AS repeat_revenue
    FROM l GROUP BY 1
),
c AS (SELECT *, CAST(revenue * 100 AS HUGEINT) AS rc, CAST(repeat_revenue * 100 AS HUGEINT) AS pc FROM g)
SELECT category_name_en, CAST(revenue AS DOUBLE) AS sales_amount, CAST(repeat_revenue AS DOUBLE) AS repeat_sales_amount,
       CAST(CASE WHEN rc <> 0 THEN
           (CASE WHEN (pc < 0) <> (rc < 0) THEN -1 ELSE 1 END) * ((20000 * abs(pc) + abs(rc)) // (2 * abs(rc))) / 100.0 END AS DOUBLE)
           AS repeat_share
FROM c
