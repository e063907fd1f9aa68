-- uses: project_detail, sales_detail, category_summary, category_share_report
-- Distinct categories, total units, exact total of rounded revenues, summed product counts.
SELECT CAST(count(DISTINCT category_name_en) AS BIGINT) AS category_count,
       CAST(coalesce(sum(sales_quantity), 0) AS BIGINT) AS total_units,
       CAST(sum(CAST(sales_amount AS DECIMAL(38,2))) AS DOUBLE) AS total_revenue,
       CAST(coalesce(sum(product_count), 0) AS BIGINT) AS product_total
FROM category_share_report
