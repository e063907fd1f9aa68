-- Source categories in use with no translation row ('absent') or a NULL or '' English name ('blank').
WITH c AS (
    SELECT product_category_name AS category_name_pt, count(*) AS products
    FROM ods_products WHERE product_category_name IS NOT NULL AND product_category_name <> ''
    GROUP BY 1
),
f AS (
    SELECT c.*, CASE WHEN t.product_category_name IS NULL THEN 'absent'
                     WHEN t.product_category_name_english IS NULL OR t.product_category_name_english = '' THEN 'blank' END AS reason
    FROM c LEFT JOIN ods_product_category_translation t ON c.category_name_pt = t.product_category_name
),
l AS (
    SELECT p.product_category_name AS category_name_pt, count(*) AS lines
    FROM ods_order_items i JOIN ods_products p ON i.product_id = p.product_id GROUP BY 1
)
SELECT f.category_name_pt, f.reason, CAST(f.products AS BIGINT) AS products, CAST(coalesce(l.lines, 0) AS BIGINT) AS lines
FROM f LEFT JOIN l ON f.category_name_pt = l.category_name_pt
WHERE f.reason IS NOT NULL
