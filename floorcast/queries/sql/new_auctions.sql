-- The IPO auctions in the feed that the register has never seen.
-- uses: ipo_notices
SELECT code, bid_start, security_name, issue_type, result_date, listing_date, floor_price
FROM ipo_notices ANTI JOIN bid_info USING (code, bid_start)
