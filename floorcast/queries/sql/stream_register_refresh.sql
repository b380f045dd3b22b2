-- The stored register's open auctions once every feed payload has arrived.
-- uses: frozen_rows, live_notices
SELECT code, bid_start, security_name, issue_type, result_date, listing_date, floor_price,
       min_win_price, avg_win_price, payload_id
FROM live_notices ANTI JOIN frozen_rows USING (code, bid_start)
