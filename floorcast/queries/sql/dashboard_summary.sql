-- The size and span of the sample behind the forecasts, and when the register last changed.
-- uses: feature_table
SELECT count(*) AS sample_size,
       count(*) FILTER (status = 'all_complete') AS completed_auctions,
       min(bid_start) AS first_bid_start,
       max(bid_start) AS last_bid_start,
       (SELECT max(update_time) FROM bid_info) AS updated_at
FROM feature_table
