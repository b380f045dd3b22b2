-- Each register row's status before and after a day's two status updates were stored.
-- uses: settings
WITH after_features AS (
    SELECT *,
           if(bool_or(status = 'crawling' AND bid_start <= run_date)
                  OVER (PARTITION BY code, bid_start),
              'features_complete', status) AS interim
    FROM (SELECT *, (SELECT run_date FROM settings) AS run_date FROM bid_info)
)
SELECT row_id, code, bid_start, status AS old_status,
       if(bid_start IS NOT NULL
              AND bool_or(interim = 'features_complete' AND listing_date <= run_date)
                  OVER (PARTITION BY code, bid_start),
          'all_complete', interim) AS status
FROM after_features
