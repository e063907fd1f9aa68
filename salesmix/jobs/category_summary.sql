-- uses: sales_detail
-- Units, exact revenue sums rounded half away from zero, distinct orders and products per category.
SELECT
    category_name_en,
    count(*) AS sales_quantity,
    CAST(round(sum(CAST(price AS DECIMAL(38,12))), 2) AS DOUBLE) AS sales_amount,
    CAST(round(sum(CAST(price AS DECIMAL(38,12)) + coalesce(CAST(freight_value AS DECIMAL(38,12)), 0)), 2) AS DOUBLE)
        AS sales_amount_with_freight,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT product_id) AS product_count
FROM sales_detail
GROUP BY category_name_en
