-- Each order line with its product's source category.
SELECT i.order_id, i.order_item_id, i.product_id, p.product_category_name
FROM ods_order_items i
LEFT JOIN ods_products p ON i.product_id = p.product_id
