-- Which auctions need features or labels today, and as of which date.
-- uses: settings
SELECT DISTINCT code, bid_start, if(status = 'crawling', 'features', 'labels') AS task,
       least(bid_start, run_date) AS asof_date, bid_start > run_date AS provisional
FROM (SELECT *, (SELECT run_date FROM settings) AS run_date FROM bid_info)
WHERE bid_start IS NOT NULL
  AND (status = 'crawling' OR (status = 'features_complete' AND listing_date <= run_date))
