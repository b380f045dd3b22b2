-- Every payload and page with the request that it answers and its verdict.
WITH fetches AS (
    SELECT 'auction_payloads' AS source_table, NULL AS code, NULL AS request_period, fetched_at,
           body AS content, true AS is_json,
           json_array_length(CASE WHEN json_valid(body) THEN body END, '$.data') > 0 AS has_data
    FROM auction_payloads
    UNION ALL
    SELECT 'price_payloads', code, strftime(price_month, '%Y-%m'), fetched_at, body, true,
           json_array_length(CASE WHEN json_valid(body) THEN body END, '$.tables[0].data') > 0
    FROM price_payloads
    UNION ALL
    SELECT 'filing_pages', code, index_year::VARCHAR, fetched_at, html, false,
           regexp_matches(html, '(?i)<tr\b')
    FROM filing_pages
    UNION ALL
    SELECT 'statement_pages', code, fiscal_year || 'Q' || fiscal_quarter || report_kind, fetched_at,
           html, false, regexp_matches(html, '(?i)<tr\b')
    FROM statement_pages
    UNION ALL
    SELECT 'revenue_pages', code, strftime(revenue_month, '%Y-%m'), fetched_at, html, false,
           regexp_matches(html, '(?i)<table[^>]*\bhasBorder\b')
    FROM revenue_pages
)
SELECT source_table, code, request_period, fetched_at,
       CASE WHEN content IS NULL THEN 'missing'
            WHEN content LIKE '%查詢過量%' THEN 'throttled'
            WHEN is_json AND NOT (json_valid(content) AND regexp_matches(content, '^\s*\{'))
                THEN 'malformed'
            WHEN has_data THEN 'ok'
            ELSE 'empty' END AS verdict
FROM fetches
