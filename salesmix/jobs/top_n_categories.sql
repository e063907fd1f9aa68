-- uses: project_detail, sales_detail, category_summary, category_share_report
-- The first ten categories by rank.
SELECT * FROM category_share_report WHERE sales_amount_rank <= 10 ORDER BY sales_amount_rank
