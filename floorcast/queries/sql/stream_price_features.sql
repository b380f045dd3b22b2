-- Every auction's stored price features once every price payload has arrived.
-- uses: price_features_by_run
SELECT * EXCLUDE (days_ago, computed_on, asof_date) FROM price_features_by_run WHERE days_ago = 0
