-- Rows that refer to no key, and keys that no row refers to, for each reference between the raw tables.
SELECT 'ods_order_items' AS from_table, 'order_id' AS from_column, 'ods_orders' AS to_table, count(*) AS row_count, count(*) FILTER (order_id IS NULL) AS null_rows,
    count(*) FILTER (order_id NOT IN (SELECT order_id FROM ods_orders WHERE order_id IS NOT NULL)) AS broken_rows,
    count(DISTINCT order_id) FILTER (order_id NOT IN (SELECT order_id FROM ods_orders WHERE order_id IS NOT NULL)) AS broken_keys,
    (SELECT count(DISTINCT order_id) FROM ods_orders WHERE order_id NOT IN (SELECT order_id FROM ods_order_items WHERE order_id IS NOT NULL)) AS unused_keys
FROM ods_order_items
UNION ALL
SELECT 'ods_order_payments' AS from_table, 'order_id' AS from_column, 'ods_orders' AS to_table, count(*) AS row_count, count(*) FILTER (order_id IS NULL) AS null_rows,
    count(*) FILTER (order_id NOT IN (SELECT order_id FROM ods_orders WHERE order_id IS NOT NULL)) AS broken_rows,
    count(DISTINCT order_id) FILTER (order_id NOT IN (SELECT order_id FROM ods_orders WHERE order_id IS NOT NULL)) AS broken_keys,
    (SELECT count(DISTINCT order_id) FROM ods_orders WHERE order_id NOT IN (SELECT order_id FROM ods_order_payments WHERE order_id IS NOT NULL)) AS unused_keys
FROM ods_order_payments
UNION ALL
SELECT 'ods_order_reviews' AS from_table, 'order_id' AS from_column, 'ods_orders' AS to_table, count(*) AS row_count, count(*) FILTER (order_id IS NULL) AS null_rows,
    count(*) FILTER (order_id NOT IN (SELECT order_id FROM ods_orders WHERE order_id IS NOT NULL)) AS broken_rows,
    count(DISTINCT order_id) FILTER (order_id NOT IN (SELECT order_id FROM ods_orders WHERE order_id IS NOT NULL)) AS broken_keys,
    (SELECT count(DISTINCT order_id) FROM ods_orders WHERE order_id NOT IN (SELECT order_id FROM ods_order_reviews WHERE order_id IS NOT NULL)) AS unused_keys
FROM ods_order_reviews
UNION ALL
SELECT 'ods_order_items' AS from_table, 'product_id' AS from_column, 'ods_products' AS to_table, count(*) AS row_count, count(*) FILTER (product_id IS NULL) AS null_rows,
    count(*) FILTER (product_id NOT IN (SELECT product_id FROM ods_products WHERE product_id IS NOT NULL)) AS broken_rows,
    count(DISTINCT product_id) FILTER (product_id NOT IN (SELECT product_id FROM ods_products WHERE product_id IS NOT NULL)) AS broken_keys,
    (SELECT count(DISTINCT product_id) FROM ods_products WHERE product_id NOT IN (SELECT product_id FROM ods_order_items WHERE product_id IS NOT NULL)) AS unused_keys
FROM ods_order_items
UNION ALL
SELECT 'ods_order_items' AS from_table, 'seller_id' AS from_column, 'ods_sellers' AS to_table, count(*) AS row_count, count(*) FILTER (seller_id IS NULL) AS null_rows,
    count(*) FILTER (seller_id NOT IN (SELECT seller_id FROM ods_sellers WHERE seller_id IS NOT NULL)) AS broken_rows,
    count(DISTINCT seller_id) FILTER (seller_id NOT IN (SELECT seller_id FROM ods_sellers WHERE seller_id IS NOT NULL)) AS broken_keys,
    (SELECT count(DISTINCT seller_id) FROM ods_sellers WHERE seller_id NOT IN (SELECT seller_id FROM ods_order_items WHERE seller_id IS NOT NULL)) AS unused_keys
FROM ods_order_items
UNION ALL
SELECT 'ods_orders' AS from_table, 'customer_id' AS from_column, 'ods_customers' AS to_table, count(*) AS row_count, count(*) FILTER (customer_id IS NULL) AS null_rows,
    count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM ods_customers WHERE customer_id IS NOT NULL)) AS broken_rows,
    count(DISTINCT customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM ods_customers WHERE customer_id IS NOT NULL)) AS broken_keys,
    (SELECT count(DISTINCT customer_id) FROM ods_customers WHERE customer_id NOT IN (SELECT customer_id FROM ods_orders WHERE customer_id IS NOT NULL)) AS unused_keys
FROM ods_orders
UNION ALL
SELECT 'ods_products' AS from_table, 'product_category_name' AS from_column, 'ods_product_category_translation' AS to_table, count(*) AS row_count, count(*) FILTER (product_category_name IS NULL) AS null_rows,
    count(*) FILTER (product_category_name NOT IN (SELECT product_category_name FROM ods_product_category_translation WHERE product_category_name IS NOT NULL)) AS broken_rows,
    count(DISTINCT product_category_name) FILTER (product_category_name NOT IN (SELECT product_category_name FROM ods_product_category_translation WHERE product_category_name IS NOT NULL)) AS broken_keys,
    (SELECT count(DISTINCT product_category_name) FROM ods_product_category_translation WHERE product_category_name NOT IN (SELECT product_category_name FROM ods_products WHERE product_category_name IS NOT NULL)) AS unused_keys
FROM ods_products
UNION ALL
SELECT 'ods_customers' AS from_table, 'customer_zip_code_prefix' AS from_column, 'ods_geolocation' AS to_table, count(*) AS row_count, count(*) FILTER (customer_zip_code_prefix IS NULL) AS null_rows,
    count(*) FILTER (customer_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM ods_geolocation WHERE geolocation_zip_code_prefix IS NOT NULL)) AS broken_rows,
    count(DISTINCT customer_zip_code_prefix) FILTER (customer_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM ods_geolocation WHERE geolocation_zip_code_prefix IS NOT NULL)) AS broken_keys,
    (SELECT count(DISTINCT geolocation_zip_code_prefix) FROM ods_geolocation WHERE geolocation_zip_code_prefix NOT IN (SELECT customer_zip_code_prefix FROM ods_customers WHERE customer_zip_code_prefix IS NOT NULL)) AS unused_keys
FROM ods_customers
UNION ALL
SELECT 'ods_sellers' AS from_table, 'seller_zip_code_prefix' AS from_column, 'ods_geolocation' AS to_table, count(*) AS row_count, count(*) FILTER (seller_zip_code_prefix IS NULL) AS null_rows,
    count(*) FILTER (seller_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM ods_geolocation WHERE geolocation_zip_code_prefix IS NOT NULL)) AS broken_rows,
    count(DISTINCT seller_zip_code_prefix) FILTER (seller_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM ods_geolocation WHERE geolocation_zip_code_prefix IS NOT NULL)) AS broken_keys,
    (SELECT count(DISTINCT geolocation_zip_code_prefix) FROM ods_geolocation WHERE geolocation_zip_code_prefix NOT IN (SELECT seller_zip_code_prefix FROM ods_sellers WHERE seller_zip_code_prefix IS NOT NULL)) AS unused_keys
FROM ods_sellers
