-- The share report over the warehouse-SQL reading: '' categories and English names kept, unparsable prices kept as NULL.
WITH items AS (
    SELECT order_id, product_id, price AS price_text,
           regexp_replace(price, '^\s+|\s+$', '', 'g') AS p,
           regexp_replace(freight_value, '^\s+|\s+$', '', 'g') AS f
    FROM ods_order_items
),
products AS (
    SELECT p.product_id, p.product_category_name AS category_name_pt,
           coalesce(t.product_category_name_english, p.product_category_name) AS category_name_en
    FROM ods_products p
    LEFT JOIN ods_product_category_translation t ON p.product_category_name = t.product_category_name
),
detail AS (
    SELECT i.order_id, i.product_id, pr.category_name_pt, pr.category_name_en, i.price_text,
        CASE WHEN regexp_full_match(i.p, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(i.p AS DOUBLE) END AS price,
        CASE WHEN regexp_full_match(i.f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(i.f AS DOUBLE) END AS freight_value
    FROM items i
    LEFT JOIN products pr ON i.product_id = pr.product_id
    LEFT JOIN ods_orders o ON i.order_id = o.order_id
    WHERE pr.category_name_pt IS NOT NULL AND i.price_text IS NOT NULL
),
summary AS (
    SELECT category_name_en,
        count(*) AS sales_quantity,
        round(sum(CAST(price AS DECIMAL(38,12))), 2) AS amt,
        round(sum(CAST(price AS DECIMAL(38,12)) + coalesce(CAST(freight_value AS DECIMAL(38,12)), 0)), 2) AS amtf,
        count(DISTINCT order_id) AS order_count,
        count(DISTINCT product_id) AS product_count
    FROM detail GROUP BY category_name_en
),
s AS (SELECT *, CAST(amt * 100 AS HUGEINT) AS cents FROM summary),
t AS (SELECT CAST(sum(sales_quantity) AS HUGEINT) AS tq, sum(cents) AS tc FROM s),
r AS (
    SELECT s.*,
        CASE WHEN t.tq <> 0 THEN
            ((20000 * abs(s.sales_quantity) + abs(t.tq)) // (2 * abs(t.tq))) / 100.0 END AS quantity_ratio,
        CASE WHEN t.tc <> 0 THEN
            (CASE WHEN (s.cents < 0) <> (t.tc < 0) THEN -1 ELSE 1 END)
            * ((20000 * abs(s.cents) + abs(t.tc)) // (2 * abs(t.tc))) / 100.0 END AS sales_amount_ratio,
        CAST(row_number() OVER (ORDER BY s.amt DESC NULLS LAST, s.category_name_en ASC NULLS LAST) AS INTEGER) AS sales_amount_rank
    FROM s, t
)
SELECT category_name_en, sales_quantity, CAST(amt AS DOUBLE) AS sales_amount, CAST(amtf AS DOUBLE) AS sales_amount_with_freight,
    order_count, product_count, CAST(quantity_ratio AS DOUBLE) AS quantity_ratio,
    CAST(sales_amount_ratio AS DOUBLE) AS sales_amount_ratio, sales_amount_rank,
    CASE WHEN sales_amount_rank <= 10 THEN '核心类目' WHEN sales_amount_rank <= 30 THEN '辅助类目' ELSE '弱势类目' END AS category_type
FROM r
