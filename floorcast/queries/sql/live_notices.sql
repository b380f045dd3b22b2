-- The current notice of each live IPO auction, with the payload that it came from.
-- uses: ingest_auction_feed
WITH newest AS (
    SELECT feed.*
    FROM ingest_auction_feed AS feed JOIN auction_payloads USING (payload_id)
    WHERE code IS NOT NULL AND bid_start IS NOT NULL AND result_date IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY code, bid_start ORDER BY fetched_at DESC, payload_id DESC, row_no)
), typed AS (
    SELECT * EXCLUDE (row_no, feed_year) REPLACE (
        CASE WHEN market LIKE '%初上市%' THEN '初上市'
             WHEN market LIKE '%初上櫃%' THEN '初上櫃'
             ELSE issue_type END AS issue_type)
    FROM newest
)
SELECT * FROM typed
WHERE cancelled IS DISTINCT FROM 'Y' AND regexp_matches(issue_type, '初上市|初上櫃')
