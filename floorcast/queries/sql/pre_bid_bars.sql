-- Each auction's latest ten bars, for the run date and for a run ten days earlier.
-- uses: auctions, ingest_price_bars, settings
WITH runs AS (
    SELECT code, bid_start, unnest([0, 10]) AS days_ago,
           (SELECT run_date FROM settings) - unnest([0, 10]) AS computed_on
    FROM auctions
), dated AS (
    SELECT *, least(bid_start, computed_on) AS asof_date FROM runs
)
SELECT dated.*, bar.* EXCLUDE (code),
       row_number() OVER (
           PARTITION BY dated.code, bid_start, days_ago ORDER BY trade_date DESC)::INT AS session_no
FROM dated
LEFT JOIN ingest_price_bars AS bar
    ON bar.code = dated.code
   AND trade_date >= date_trunc('month', asof_date) - INTERVAL 1 MONTH AND trade_date < asof_date
QUALIFY session_no <= 10
