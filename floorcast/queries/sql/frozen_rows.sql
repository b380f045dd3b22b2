-- The register rows that a refresh keeps.
-- uses: register_rows
SELECT * EXCLUDE (row_id) FROM register_rows WHERE coalesce(status, 'all_complete') = 'all_complete'
