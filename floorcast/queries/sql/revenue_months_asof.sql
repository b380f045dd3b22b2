-- The five revenue months that had been published before each auction.
-- uses: auctions, extract_monthly_revenue
WITH wanted AS (
    SELECT code, bid_start, months_back,
           (date_trunc('month', asof_date - 10) - to_months(1 + months_back))::DATE AS revenue_month
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS months_back FROM auctions)
)
SELECT wanted.*, revenue, yoy
FROM wanted LEFT JOIN extract_monthly_revenue USING (code, revenue_month)
