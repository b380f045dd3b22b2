-- The stored table of how each auction's stock traded in the ten sessions before bidding.
-- uses: price_features_by_run
SELECT * EXCLUDE (days_ago, computed_on, asof_date, session_count)
FROM price_features_by_run
WHERE days_ago = 0
