-- Completed auctions whose prices or listing date the feed has restated since.
-- uses: auctions, ipo_notices
SELECT code, bid_start,
       a.listing_date AS stored_listing_date, n.listing_date AS feed_listing_date,
       a.floor_price AS stored_floor_price, n.floor_price AS feed_floor_price,
       a.min_win_price AS stored_min_win_price, n.min_win_price AS feed_min_win_price,
       a.avg_win_price AS stored_avg_win_price, n.avg_win_price AS feed_avg_win_price,
       (a.listing_date IS DISTINCT FROM n.listing_date)::INT
           + (a.floor_price IS DISTINCT FROM n.floor_price)::INT
           + (a.min_win_price IS DISTINCT FROM n.min_win_price)::INT
           + (a.avg_win_price IS DISTINCT FROM n.avg_win_price)::INT AS changed_count
FROM auctions AS a JOIN ipo_notices AS n USING (code, bid_start)
WHERE status = 'all_complete' AND changed_count > 0
