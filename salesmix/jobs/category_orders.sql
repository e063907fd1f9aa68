-- uses: project_detail, sales_detail, category_summary
-- Distinct orders per category.
SELECT category_name_en, order_count FROM category_summary
