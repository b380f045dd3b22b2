-- The stored table of the 14 market conditions before each auction.
-- uses: auctions, institutional_flow, margin_change, tw_index_stats, us_index_returns
SELECT * EXCLUDE (asof_date)
FROM (SELECT code, bid_start, asof_date FROM auctions)
JOIN institutional_flow USING (asof_date)
JOIN margin_change USING (asof_date)
JOIN us_index_returns USING (asof_date)
JOIN tw_index_stats USING (asof_date)
