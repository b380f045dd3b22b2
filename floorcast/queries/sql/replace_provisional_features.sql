-- Stored price features after two runs, the second redoing only auctions still collecting.
-- uses: price_features_by_run
SELECT * EXCLUDE (days_ago, session_count)
FROM price_features_by_run AS run
WHERE (days_ago = 0) = EXISTS (
    SELECT 1 FROM bid_info
    WHERE code = run.code AND bid_start = run.bid_start AND status = 'crawling')
