-- uses: project_detail, sales_detail, category_summary
-- Shares of units and rounded revenue, exact and rounded half away from zero; rank and tier label.
WITH s AS (
    SELECT *, CAST(round(CAST(sales_amount AS DECIMAL(38,2)) * 100) AS HUGEINT) AS cents
    FROM category_summary
),
t AS (
    SELECT CAST(sum(sales_quantity) AS HUGEINT) AS tq, sum(cents) AS tc FROM s
),
r AS (
    SELECT
        s.*,
        CASE WHEN t.tq <> 0 THEN
            (CASE WHEN (s.sales_quantity < 0) <> (t.tq < 0) THEN -1 ELSE 1 END)
            * ((20000 * abs(s.sales_quantity) + abs(t.tq)) // (2 * abs(t.tq))) / 100.0 END AS quantity_ratio,
        CASE WHEN t.tc <> 0 THEN
            (CASE WHEN (s.cents < 0) <> (t.tc < 0) THEN -1 ELSE 1 END)
            * ((20000 * abs(s.cents) + abs(t.tc)) // (2 * abs(t.tc))) / 100.0 END AS sales_amount_ratio,
        CAST(row_number() OVER (ORDER BY s.sales_amount DESC NULLS LAST, s.category_name_en ASC NULLS LAST) AS INTEGER)
            AS sales_amount_rank
    FROM s, t
)
SELECT
    category_name_en, sales_quantity, sales_amount, sales_amount_with_freight, order_count, product_count,
    CAST(quantity_ratio AS DOUBLE) AS quantity_ratio,
    CAST(sales_amount_ratio AS DOUBLE) AS sales_amount_ratio,
    sales_amount_rank,
    CASE WHEN sales_amount_rank <= 10 THEN '核心类目' WHEN sales_amount_rank <= 30 THEN '辅助类目' ELSE '弱势类目' END
        AS category_type
FROM r
