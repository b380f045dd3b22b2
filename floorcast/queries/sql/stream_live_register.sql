-- What the polls make of a register that was stored, with its features, ten days before.
-- uses: register_rows
WITH auction_payloads AS (
    FROM auction_polls
), last_words AS (
    SELECT code, bid_start, max(fetched_at) AS fetched_at
    FROM ({{ingest_auction_feed}}) JOIN auction_polls USING (payload_id)
    WHERE code IS NOT NULL AND bid_start IS NOT NULL AND result_date IS NOT NULL
    GROUP BY ALL
), registered AS (
    SELECT *, count(*) OVER auction AS register_rows, max(update_time) OVER auction AS updated,
           bool_or(coalesce(status, 'all_complete') = 'all_complete') OVER auction AS frozen
    FROM register_rows
    WHERE bid_start IS NOT NULL
    WINDOW auction AS (PARTITION BY code, bid_start)
    QUALIFY row_id = min(row_id) OVER auction
), judged AS (
    SELECT code, bid_start, fetched_at, registered, notice,
           CASE WHEN row_id IS NULL THEN 'added'
                WHEN frozen THEN 'frozen'
                WHEN fetched_at IS NULL OR fetched_at <= updated THEN 'kept'
                WHEN payload_id IS NULL THEN 'withdrawn'
                ELSE 'replaced' END AS outcome
    FROM registered
    FULL JOIN ({{live_notices}}) AS notice USING (code, bid_start)
    LEFT JOIN last_words USING (code, bid_start)
), final_rows AS (
    SELECT code, bid_start, outcome, registered.register_rows, registered.status,
           registered.update_time, registered.listing_date, registered.floor_price,
           registered.avg_win_price
    FROM judged WHERE outcome IN ('frozen', 'kept')
    UNION ALL
    SELECT code, bid_start, outcome, 1, 'crawling', fetched_at, notice.listing_date,
           notice.floor_price, notice.avg_win_price
    FROM judged WHERE outcome IN ('replaced', 'added')
)
SELECT final_rows.*, last_price, eps, rev_latest, foreign_net
FROM final_rows LEFT JOIN ({{assemble_features@2025-12-05}}) USING (code, bid_start)
UNION ALL BY NAME
SELECT code, bid_start, outcome, 0 AS register_rows FROM judged WHERE outcome = 'withdrawn'
