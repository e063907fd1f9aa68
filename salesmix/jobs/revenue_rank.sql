-- uses: project_detail, sales_detail, category_summary, category_share_report
-- Rank by revenue of each category.
SELECT category_name_en, sales_amount, sales_amount_rank FROM category_share_report
