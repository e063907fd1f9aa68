-- uses: detail_order_facts
-- Lines, delivered lines and late lines (delivered after the estimated date) per category and purchase month.
WITH parsed AS (
    SELECT category_name_en, strftime(order_date, '%Y-%m') AS order_month,
        CAST(CASE WHEN regexp_full_match(dl, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
             THEN TRY_CAST(replace(dl, 'T', ' ') AS TIMESTAMP) END AS DATE) AS delivered,
        CAST(CASE WHEN regexp_full_match(es, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
             THEN TRY_CAST(replace(es, 'T', ' ') AS TIMESTAMP) END AS DATE) AS estimated
    FROM (SELECT *, regexp_replace(order_delivered_customer_date, '^\s+|\s+$', '', 'g') AS dl,
                    regexp_replace(order_estimated_delivery_date, '^\s+|\s+$', '', 'g') AS es
          FROM detail_order_facts)
),
g AS (
    SELECT category_name_en, order_month, count(*) AS lines,
        CAST(sum(CASE WHEN delivered IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS delivered_lines,
        CAST(sum(CASE WHEN delivered IS NOT NULL AND delivered > estimated THEN 1 ELSE 0 END) AS BIGINT) AS late_lines
    FROM parsed GROUP BY 1, 2
)
SELECT category_name_en, order_month, CAST(lines AS BIGINT) AS lines, delivered_lines, late_lines,
    CAST(CASE WHEN delivered_lines <> 0
         THEN ((20000 * CAST(late_lines AS HUGEINT) + delivered_lines) // (2 * CAST(delivered_lines AS HUGEINT))) / 100.0 END AS DOUBLE)
        AS late_share
FROM g
