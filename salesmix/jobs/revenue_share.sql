-- uses: project_detail, sales_detail, category_summary, category_share_report
-- Percent of all rounded revenue of each category.
SELECT category_name_en, sales_amount_ratio FROM category_share_report
