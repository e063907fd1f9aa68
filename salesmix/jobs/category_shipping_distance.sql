-- uses: detail_order_facts
-- How far each category's goods travel from seller to customer, and the freight paid for lines with both places known.
WITH points AS (
    SELECT geolocation_zip_code_prefix AS prefix,
        CASE WHEN regexp_full_match(trim(geolocation_lat, e' \t\n\x0b\f\r'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(geolocation_lat, e' \t\n\x0b\f\r') AS DOUBLE) END AS lat,
        CASE WHEN regexp_full_match(trim(geolocation_lng, e' \t\n\x0b\f\r'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(geolocation_lng, e' \t\n\x0b\f\r') AS DOUBLE) END AS lng
    FROM ods_geolocation
),
places AS (SELECT prefix, median(lat) AS lat, median(lng) AS lng FROM points WHERE lat IS NOT NULL AND lng IS NOT NULL GROUP BY prefix),
lines AS (
    SELECT d.category_name_en, d.freight_value,
        CASE WHEN f.lat IS NOT NULL AND t.lat IS NOT NULL THEN acos(least(1, greatest(-1, sin(radians(f.lat)) * sin(radians(t.lat))
            + cos(radians(f.lat)) * cos(radians(t.lat)) * cos(radians(t.lng - f.lng))))) * 6371 END AS km
    FROM detail_order_facts d
    LEFT JOIN ods_sellers s ON s.seller_id = d.seller_id LEFT JOIN places f ON f.prefix = s.seller_zip_code_prefix
    LEFT JOIN ods_customers c ON c.customer_id = d.customer_id LEFT JOIN places t ON t.prefix = c.customer_zip_code_prefix
)
SELECT category_name_en, count(*) AS line_count, count(km) AS located_lines, avg(km) AS average_distance_km,
    avg(freight_value) FILTER (km IS NOT NULL) AS average_freight
FROM lines GROUP BY category_name_en
