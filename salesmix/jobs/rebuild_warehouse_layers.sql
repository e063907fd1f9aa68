-- uses: project_detail, sales_detail, category_summary, category_share_report
-- The share report, as stored by the layered refresh.
SELECT * FROM category_share_report
