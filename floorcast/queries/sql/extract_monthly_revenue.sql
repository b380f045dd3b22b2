-- Each company's revenue and year-on-year change per month, from either page layout.
-- uses: revenue_reports
SELECT code, revenue_month, revenue, revenue_year_ago, yoy, page_id
FROM (SELECT DISTINCT code, revenue_month FROM revenue_pages)
LEFT JOIN (SELECT * FROM revenue_reports WHERE recency = 1) USING (code, revenue_month)
