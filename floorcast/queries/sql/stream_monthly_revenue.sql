-- Each month's stored revenue, and how often it was restated, once every page has arrived.
-- uses: revenue_reports
SELECT code, revenue_month, arg_min_null(revenue, recency) AS revenue,
       arg_min_null(yoy, recency) AS yoy, arg_min(page_id, recency) AS page_id,
       count(*) AS page_count, count(DISTINCT revenue) AS revenue_versions
FROM revenue_reports
GROUP BY code, revenue_month
