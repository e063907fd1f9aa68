-- uses: project_detail, sales_detail
-- The share report per purchase month ('YYYY-MM', NULL month for lines without a date).
WITH summary AS (
    SELECT strftime(order_date, '%Y-%m') AS order_month, category_name_en,
        count(*) AS sales_quantity,
        round(sum(CAST(price AS DECIMAL(38,12))), 2) AS amt,
        count(DISTINCT order_id) AS order_count,
        count(DISTINCT product_id) AS product_count
    FROM sales_detail GROUP BY 1, 2
),
s AS (SELECT *, CAST(amt * 100 AS HUGEINT) AS cents FROM summary),
t AS (SELECT order_month, CAST(sum(sales_quantity) AS HUGEINT) AS tq, sum(cents) AS tc FROM s GROUP BY order_month),
r AS (
    SELECT s.*,
        CASE WHEN t.tq <> 0 THEN ((20000 * abs(s.sales_quantity) + abs(t.tq)) // (2 * abs(t.tq))) / 100.0 END AS quantity_ratio,
        CASE WHEN t.tc <> 0 THEN
            (CASE WHEN (s.cents < 0) <> (t.tc < 0) THEN -1 ELSE 1 END)
            * ((20000 * abs(s.cents) + abs(t.tc)) // (2 * abs(t.tc))) / 100.0 END AS sales_amount_ratio,
        CAST(row_number() OVER (PARTITION BY s.order_month ORDER BY s.amt DESC NULLS LAST, s.category_name_en ASC NULLS LAST) AS INTEGER)
            AS sales_amount_rank
    FROM s JOIN t ON s.order_month IS NOT DISTINCT FROM t.order_month
)
SELECT order_month, category_name_en, sales_quantity, CAST(amt AS DOUBLE) AS sales_amount, order_count, product_count,
    CAST(quantity_ratio AS DOUBLE) AS quantity_ratio, CAST(sales_amount_ratio AS DOUBLE) AS sales_amount_ratio,
    sales_amount_rank,
    CASE WHEN sales_amount_rank <= 10 THEN 'core' WHEN sales_amount_rank <= 30 THEN 'support' ELSE 'weak' END AS category_type_code
FROM r
