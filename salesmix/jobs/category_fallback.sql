-- Each product's source category and English name, falling back to the source name.
SELECT p.product_id, p.product_category_name AS category_name_pt,
       coalesce(nullif(t.product_category_name_english, ''), p.product_category_name) AS category_name_en
FROM ods_products p
LEFT JOIN ods_product_category_translation t ON p.product_category_name = t.product_category_name
