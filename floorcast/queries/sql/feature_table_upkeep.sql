-- The feature table, with how each row differs from the table of ten days before.
-- uses: feature_table
SELECT feature_table.*,
       CASE WHEN earlier.code IS NULL THEN 'added'
            WHEN earlier IS DISTINCT FROM feature_table THEN 'revised'
            ELSE 'unchanged' END AS change
FROM feature_table
LEFT JOIN ({{feature_table@2025-12-05}}) AS earlier USING (code, bid_start)
