-- The stored labels of the auctions with a first session, once every bar has arrived.
-- uses: first_sessions
SELECT code, bid_start, listing_date, trade_date, bar_id, close_price, avg_markup, min_markup,
       profit_rate
FROM first_sessions
WHERE bar_id IS NOT NULL
