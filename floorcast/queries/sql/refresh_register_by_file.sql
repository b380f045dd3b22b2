-- The open auctions after each of three days, on which the feed lands in thirds by landing number.
-- uses: settings
WITH numbers AS (
    SELECT min(payload_id) AS first_id, max(payload_id) - first_id + 1 AS span FROM auction_payloads
), landed AS MATERIALIZED (
    SELECT auction_payloads.*,
           (payload_id < first_id + span // 3)::INT
           + (payload_id < first_id + span * 2 // 3)::INT AS days_ago
    FROM auction_payloads, numbers
), states AS (
    (WITH auction_payloads AS (FROM landed WHERE days_ago >= 2)
     SELECT 2 AS days_ago, * FROM ({{stream_register_refresh}}))
    UNION ALL
    (WITH auction_payloads AS (FROM landed WHERE days_ago >= 1)
     SELECT 1, * FROM ({{stream_register_refresh}}))
    UNION ALL
    SELECT 0, * FROM ({{stream_register_refresh}})
)
SELECT (SELECT run_date FROM settings) - days_ago AS run_date,
       (SELECT count(*) FROM landed WHERE days_ago = states.days_ago) AS payloads_read,
       code, bid_start, listing_date, floor_price, avg_win_price, payload_id
FROM states
