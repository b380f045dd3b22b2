-- The innermost table rows of all pages; of a revenue page, only those of its bordered table.
-- `stretches` holds each cell's decoded pieces of text between tags, and `cells` its whole text.
WITH pages AS (
    SELECT 'filing' AS source, page_id, html FROM filing_pages
    UNION ALL
    SELECT 'statement', page_id, html FROM statement_pages
    UNION ALL
    SELECT 'revenue', page_id, regexp_extract(html, '(?is)<table[^>]*\bhasBorder\b.*?</table>')
    FROM revenue_pages
), cut AS (
    SELECT source, page_id,
           [string_split_regex(piece, '(?i)<tr\b[^>]*>')[-1]
               FOR piece IN string_split_regex(html, '(?i)</tr>')
               IF regexp_matches(piece, '(?i)<tr\b')] AS markups
    FROM pages
), numbered AS (
    SELECT source, page_id, generate_subscripts(markups, 1)::INT AS row_no, unnest(markups) AS markup
    FROM cut
)
SELECT source, page_id, row_no,
       [string_split_regex(replace(replace(cell, '&nbsp;', ' '), '&amp;', '&'), '<[^>]*>')
           FOR cell IN regexp_extract_all(markup, '(?is)<td\b[^>]*>(.*?)</td>', 1)] AS stretches,
       [trim(regexp_replace(array_to_string(parts, ''), '[\s\v\x85\p{Z}]+', ' ', 'g'))
           FOR parts IN stretches] AS cells
FROM numbered
