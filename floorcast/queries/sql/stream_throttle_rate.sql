-- Each page source's daily share of throttled and missing pages, once all have arrived.
-- uses: fetch_verdicts
SELECT source_table, fetched_at::DATE AS fetch_date, count(*) AS fetch_count,
       count(*) FILTER (verdict = 'throttled') AS throttled_count,
       count(*) FILTER (verdict = 'missing') AS missing_count,
       (throttled_count + missing_count) / fetch_count AS failure_share
FROM fetch_verdicts
WHERE source_table LIKE '%pages'
GROUP BY source_table, fetch_date
