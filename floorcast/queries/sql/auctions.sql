-- Each auction's first register row, with its number of rows and its as-of date.
-- uses: register_rows, settings
SELECT *,
       count(*) OVER (PARTITION BY code, bid_start) AS copies,
       least(bid_start, (SELECT run_date FROM settings)) AS asof_date
FROM register_rows
WHERE bid_start IS NOT NULL
QUALIFY row_id = min(row_id) OVER (PARTITION BY code, bid_start)
