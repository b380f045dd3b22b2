-- The stored register after its open auctions were replaced by the feed's current notices.
-- uses: frozen_rows, ipo_notices, settings
SELECT * FROM frozen_rows
UNION ALL
SELECT *, (SELECT run_date::TIMESTAMP FROM settings), 'crawling'
FROM ipo_notices ANTI JOIN frozen_rows USING (code, bid_start)
