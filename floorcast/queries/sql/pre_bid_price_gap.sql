-- How far above the floor each stock traded before bidding, and what bidders then paid.
-- uses: auction_labels, auctions, stream_price_features
SELECT code, bid_start, floor_price, session_count, last_price, return_10d,
       nullif(last_price / floor_price, 'nan') - 1 AS gap_pct,
       round_even(nullif(last_amount / avg_amount_10d, 'nan') * 1000, 0) / 1000 AS market_heat,
       avg_markup, profit_rate
FROM auctions
JOIN stream_price_features USING (code, bid_start)
LEFT JOIN auction_labels USING (code, bid_start)
