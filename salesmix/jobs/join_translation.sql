-- uses: join_products
-- Each order line with its product category's English name.
SELECT j.order_id, j.order_item_id, j.product_id, j.product_category_name, t.product_category_name_english
FROM join_products j
LEFT JOIN ods_product_category_translation t ON j.product_category_name = t.product_category_name
