-- Quarantine the failed fetches, and count all by source, year and verdict.
-- uses: fetch_verdicts
SELECT source_table, year(fetched_at)::INT AS fetch_year, verdict, count(*) AS fetch_count,
       max(fetched_at) AS last_fetched_at
FROM fetch_verdicts
GROUP BY ALL
