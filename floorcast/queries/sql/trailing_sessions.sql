-- The up to ten sessions behind each auction's price features, the latest first.
-- uses: pre_bid_bars
SELECT code, bid_start, session_no, trade_date, avg_price, amount, trades
FROM pre_bid_bars
WHERE days_ago = 0 AND trade_date IS NOT NULL
