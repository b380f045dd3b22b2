-- The completed auctions that cannot be trained on, and why.
-- uses: auction_labels, auctions, fill_market_gaps
WITH checked AS (
    SELECT code, bid_start,
           auctions.listing_date IS NULL OR floor_price IS NULL OR max_bid_lots IS NULL
               AS missing_terms,
           list_count([*COLUMNS('_net$|_chg$|_avg_volume$|_ret_pct$')]) < 14 AS missing_market,
           avg_markup IS NULL OR min_markup IS NULL OR profit_rate IS NULL AS missing_labels
    FROM auctions
    JOIN fill_market_gaps USING (code, bid_start)
    LEFT JOIN auction_labels USING (code, bid_start)
    WHERE status = 'all_complete'
)
SELECT * FROM checked WHERE missing_terms OR missing_market OR missing_labels
