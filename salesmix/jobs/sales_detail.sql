-- uses: project_detail
-- The cleaned sales detail: pairings with a category and a numeric price, with line measures.
SELECT
    *,
    1 AS quantity,
    price AS sales_amount,
    price + coalesce(freight_value, 0.0) AS sales_amount_with_freight,
    CAST(order_purchase_ts AS DATE) AS order_date
FROM project_detail
WHERE category_name_pt IS NOT NULL AND category_name_pt <> '' AND price IS NOT NULL
