-- uses: project_detail, sales_detail, category_summary, grand_totals
-- The category summary with the grand totals on every row.
SELECT s.*, g.total_quantity, g.total_sales_amount FROM category_summary s CROSS JOIN grand_totals g
