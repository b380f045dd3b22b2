-- The feature table with one row per auction and feature or label.
-- uses: chronological_split, feature_table
WITH doubles AS (
    SELECT code, bid_start, split,
           COLUMNS(* EXCLUDE (code, bid_start, listing_date, security_name, status, split, pos))::DOUBLE
    FROM feature_table JOIN chronological_split USING (code, bid_start)
)
SELECT code, bid_start, split, column_name, if(isfinite(cell), cell, NULL) AS x,
       column_name IN ('avg_markup', 'min_markup', 'profit_rate') AS is_label
FROM doubles
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (code, bid_start, split))))
