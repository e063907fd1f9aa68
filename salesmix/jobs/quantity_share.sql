-- uses: project_detail, sales_detail, category_summary, category_share_report
-- Percent of all units of each category.
SELECT category_name_en, quantity_ratio FROM category_share_report
