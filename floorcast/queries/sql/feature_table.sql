-- The cleaned table of 56 features and three labels that models and reports start from.
-- uses: cleaned_features, derived_features, incomplete_auctions
SELECT * EXCLUDE (avg_markup, min_markup, profit_rate, status),
       avg_markup, min_markup, profit_rate, status
FROM cleaned_features
JOIN derived_features USING (code, bid_start)
ANTI JOIN incomplete_auctions USING (code, bid_start)
