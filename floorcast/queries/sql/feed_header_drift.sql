-- Which headers the feed used in each year, to expose renamed and unknown ones.
-- uses: feed_headers
WITH years AS (
    SELECT feed_year, count(*) AS year_payloads
    FROM auction_payloads
    WHERE json_type(CASE WHEN json_valid(body) THEN body END, '$.fields') = 'ARRAY'
    GROUP BY feed_year
)
SELECT feed_year, header_text, column_name, count(DISTINCT payload_id) AS payload_count,
       year_payloads
FROM feed_headers JOIN years USING (feed_year)
WHERE header_text IS NOT NULL
GROUP BY ALL
