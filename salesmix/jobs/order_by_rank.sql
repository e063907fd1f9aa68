-- uses: project_detail, sales_detail, category_summary, category_share_report
-- The report in ascending rank.
SELECT * FROM category_share_report ORDER BY sales_amount_rank
