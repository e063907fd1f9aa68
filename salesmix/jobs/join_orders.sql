-- Each order line with each matching order's status and purchase time text.
SELECT i.order_id, i.order_item_id, i.product_id, o.order_status, o.order_purchase_timestamp
FROM ods_order_items i
LEFT JOIN ods_orders o ON i.order_id = o.order_id
