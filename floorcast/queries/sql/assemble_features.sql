-- Each auction's terms, four feature groups and labels in one wide row, before any cleaning.
-- uses: auction_labels, auctions, financial_features, market_features, price_features
-- uses: revenue_features
SELECT code, bid_start, auctions.listing_date, security_name, floor_price, max_bid_lots,
       revenue_growth, net_income_growth, eps_growth, roe, roe_growth, roa, roa_growth,
       bvps, bvps_growth, debt_ratio, debt_ratio_growth, eps,
       revenue_features.* EXCLUDE (code, bid_start),
       price_features.* EXCLUDE (code, bid_start),
       market_features.* EXCLUDE (code, bid_start),
       avg_markup, min_markup, profit_rate, status
FROM auctions
LEFT JOIN financial_features USING (code, bid_start)
LEFT JOIN revenue_features USING (code, bid_start)
LEFT JOIN price_features USING (code, bid_start)
LEFT JOIN market_features USING (code, bid_start)
LEFT JOIN auction_labels USING (code, bid_start)
