-- uses: project_detail, sales_detail
-- The sales detail kept by the stream.
SELECT * FROM sales_detail
