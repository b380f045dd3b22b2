-- The revenue features after export as a CSV snapshot and loading from it.
-- uses: revenue_features
SELECT * FROM revenue_features
