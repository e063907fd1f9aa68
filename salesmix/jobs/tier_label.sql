-- uses: project_detail, sales_detail, category_summary, category_share_report
-- Tier label by rank of each category.
SELECT category_name_en, sales_amount_rank, category_type FROM category_share_report
