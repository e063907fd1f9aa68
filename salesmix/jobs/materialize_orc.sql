-- uses: project_detail, sales_detail, category_summary
-- The category summary, as stored and read back.
SELECT * FROM category_summary
