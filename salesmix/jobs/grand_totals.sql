-- uses: project_detail, sales_detail, category_summary
-- Total units and the exact sum of the rounded category revenues.
SELECT CAST(sum(sales_quantity) AS BIGINT) AS total_quantity,
       CAST(sum(CAST(sales_amount AS DECIMAL(38,2))) AS DOUBLE) AS total_sales_amount
FROM category_summary
