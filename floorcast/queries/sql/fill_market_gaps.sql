-- Market features with gaps filled from the preceding auctions, with a count of fills.
-- uses: market_features
WITH filled AS (
    SELECT code, bid_start,
           last_value(COLUMNS(* EXCLUDE (code, bid_start)) IGNORE NULLS)
               OVER (ORDER BY bid_start, code ROWS 10 PRECEDING),
           list_count([*COLUMNS(* EXCLUDE (code, bid_start))]) AS known
    FROM market_features
)
SELECT * EXCLUDE (known),
       (list_count([*COLUMNS(* EXCLUDE (code, bid_start, known))]) - known)::INT AS filled_count
FROM filled
