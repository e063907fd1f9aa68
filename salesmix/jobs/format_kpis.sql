-- uses: project_detail, sales_detail, category_summary, category_share_report, dashboard_headline_kpis
-- Headline figures as text with thousands separators; money with two decimals.
SELECT format('{:,}', category_count) AS category_count_text,
       format('{:,}', total_units) AS total_units_text,
       CASE WHEN total_revenue IS NOT NULL
            THEN format('{:,.2f}', round(CAST(total_revenue AS DECIMAL(38,4)), 2)) END AS total_revenue_text,
       format('{:,}', product_total) AS product_total_text
FROM dashboard_headline_kpis
