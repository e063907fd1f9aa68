-- uses: project_detail, sales_detail
-- The sales detail, as stored and read back.
SELECT * FROM sales_detail
