-- The auctions that a first collection adds, assembled over the rebuilt register.
-- uses: refresh_register, settings
WITH bid_info AS (
    SELECT row_number() OVER () AS row_id, * FROM refresh_register WHERE status = 'crawling'
), assembled AS (
    SELECT *, (SELECT run_date FROM settings) AS run_date FROM ({{assemble_features}})
)
SELECT * EXCLUDE (run_date) REPLACE (
    CASE WHEN bid_start > run_date THEN 'crawling'
         WHEN listing_date <= run_date THEN 'all_complete'
         ELSE 'features_complete' END AS status)
FROM assembled
