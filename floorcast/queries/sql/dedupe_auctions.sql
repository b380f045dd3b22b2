-- The first register row of each auction, numbered in chronological order.
-- uses: auctions
SELECT code, bid_start, row_id, row_number() OVER (ORDER BY bid_start, code) - 1 AS pos, copies,
       status, floor_price, listing_date
FROM auctions
