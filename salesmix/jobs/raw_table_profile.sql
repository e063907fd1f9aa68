-- Rows, NULL cells, blank cells ('' or white space only) and exact distinct values per raw table and column.
WITH cells AS (
    SELECT 'ods_orders' AS table_name, column_name, value
    FROM ods_orders UNPIVOT INCLUDE NULLS (value FOR column_name IN (order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date))
    UNION ALL
    SELECT 'ods_order_items' AS table_name, column_name, value
    FROM ods_order_items UNPIVOT INCLUDE NULLS (value FOR column_name IN (order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value))
    UNION ALL
    SELECT 'ods_products' AS table_name, column_name, value
    FROM ods_products UNPIVOT INCLUDE NULLS (value FOR column_name IN (product_id, product_category_name, product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm))
    UNION ALL
    SELECT 'ods_product_category_translation' AS table_name, column_name, value
    FROM ods_product_category_translation UNPIVOT INCLUDE NULLS (value FOR column_name IN (product_category_name, product_category_name_english))
    UNION ALL
    SELECT 'ods_customers' AS table_name, column_name, value
    FROM ods_customers UNPIVOT INCLUDE NULLS (value FOR column_name IN (customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state))
    UNION ALL
    SELECT 'ods_sellers' AS table_name, column_name, value
    FROM ods_sellers UNPIVOT INCLUDE NULLS (value FOR column_name IN (seller_id, seller_zip_code_prefix, seller_city, seller_state))
    UNION ALL
    SELECT 'ods_order_payments' AS table_name, column_name, value
    FROM ods_order_payments UNPIVOT INCLUDE NULLS (value FOR column_name IN (order_id, payment_sequential, payment_type, payment_installments, payment_value))
    UNION ALL
    SELECT 'ods_order_reviews' AS table_name, column_name, value
    FROM ods_order_reviews UNPIVOT INCLUDE NULLS (value FOR column_name IN (review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp))
    UNION ALL
    SELECT 'ods_geolocation' AS table_name, column_name, value
    FROM ods_geolocation UNPIVOT INCLUDE NULLS (value FOR column_name IN (geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state))
)
SELECT table_name, column_name,
    CAST(count(*) AS BIGINT) AS row_count,
    CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS null_count,
    CAST(count(*) FILTER (WHERE regexp_full_match(value, '\s*')) AS BIGINT) AS blank_count,
    CAST(count(DISTINCT value) AS BIGINT) AS distinct_count
FROM cells GROUP BY table_name, column_name
