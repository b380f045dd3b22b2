-- The correlation of every two untransformed features on the training rows.
-- uses: feature_values
WITH train AS (SELECT * FROM feature_values WHERE split = 'train' AND NOT is_label)
SELECT a.column_name AS feature_a, b.column_name AS feature_b, count(a.x + b.x) AS pair_count,
       nullif(corr(a.x, b.x), 'nan') AS r
FROM train AS a JOIN train AS b USING (code, bid_start)
WHERE a.column_name < b.column_name
GROUP BY ALL
