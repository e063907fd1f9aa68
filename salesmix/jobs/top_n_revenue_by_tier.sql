-- uses: project_detail, sales_detail, category_summary, category_share_report
-- Revenue and tier label of each top-ten category.
SELECT sales_amount_rank, category_name_en, sales_amount, category_type
FROM category_share_report WHERE sales_amount_rank <= 10 ORDER BY sales_amount_rank
