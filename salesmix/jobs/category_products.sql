-- uses: project_detail, sales_detail, category_summary
-- Distinct products per category.
SELECT category_name_en, product_count FROM category_summary
