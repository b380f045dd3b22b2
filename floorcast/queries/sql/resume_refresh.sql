-- What each table holds after the collection stage was twice aborted and restarted.
-- uses: collected_auctions, frozen_rows
WITH stored AS (
    SELECT 'bid_info' AS table_name, code, bid_start, status FROM frozen_rows
    UNION ALL
    SELECT unnest(['bid_info', 'fin_stmts', 'history_price_info', 'revenue_info', 'all_market_info']),
           code, bid_start, status
    FROM collected_auctions
    UNION ALL
    SELECT 'target_variable', code, bid_start, status
    FROM collected_auctions
    WHERE status = 'all_complete'
)
SELECT table_name, coalesce(status, 'unknown') AS status, count(*) AS row_count,
       count(DISTINCT (code, bid_start)) FILTER (bid_start IS NOT NULL) AS auction_count
FROM stored
GROUP BY ALL
