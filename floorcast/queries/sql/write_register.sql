-- The register cleaned of null markers, stored by bid month and read back.
-- uses: register_rows, settings
WITH landed AS (
    SELECT *, (SELECT null_markers FROM settings) AS markers, (SELECT blanks FROM settings) AS blanks
    FROM register_rows
), cleaned AS (
    SELECT * EXCLUDE (markers, blanks) REPLACE (
        if(list_contains(markers, code), NULL, trim(code, blanks)) AS code,
        if(list_contains(markers, security_name), NULL, trim(security_name, blanks)) AS security_name,
        if(list_contains(markers, market), NULL, trim(market, blanks)) AS market,
        if(list_contains(markers, issue_type), NULL, trim(issue_type, blanks)) AS issue_type,
        if(list_contains(markers, auction_method), NULL, trim(auction_method, blanks)) AS auction_method,
        if(list_contains(markers, underwriter), NULL, trim(underwriter, blanks)) AS underwriter,
        if(list_contains(markers, cancelled), NULL, trim(cancelled, blanks)) AS cancelled,
        if(list_contains(markers, status), NULL, trim(status, blanks)) AS status)
    FROM landed
)
SELECT *, strftime(bid_start, '%Y-%m') AS bid_month FROM cleaned WHERE code IS NOT NULL
