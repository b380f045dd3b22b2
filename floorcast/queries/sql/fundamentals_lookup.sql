-- Every registered security's key fundamentals as of its latest auction.
-- uses: feature_table
SELECT code, bid_start, eps, eps_growth, revenue_growth, roe, bvps, debt_ratio
FROM (SELECT DISTINCT code FROM bid_info) LEFT JOIN feature_table USING (code)
QUALIFY 1 = row_number() OVER (PARTITION BY code ORDER BY bid_start DESC)
