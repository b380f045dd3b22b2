-- The auctions still in progress, with their floor price and dates.
-- uses: register_rows
SELECT security_name, code, bid_start, bid_end, floor_price, result_date, listing_date
FROM register_rows
WHERE status IN ('crawling', 'features_complete')
