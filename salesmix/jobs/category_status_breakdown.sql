-- uses: project_detail, sales_detail
-- Units, rounded revenue and distinct orders per category and order status (as stored).
SELECT category_name_en, order_status,
    count(*) AS sales_quantity,
    CAST(round(sum(CAST(price AS DECIMAL(38,12))), 2) AS DOUBLE) AS sales_amount,
    count(DISTINCT order_id) AS order_count
FROM sales_detail GROUP BY category_name_en, order_status
