-- Which features and labels are binary, and which are skewed, on the training rows.
-- uses: feature_values
WITH centred AS (
    SELECT *, x - avg(x) OVER (PARTITION BY column_name) AS deviation
    FROM feature_values
    WHERE split = 'train'
)
SELECT column_name, count(x) AS value_count, coalesce(bool_and(x IN (0, 1)), true) AS is_binary,
       CASE WHEN value_count < 3 THEN NULL WHEN min(x) = max(x) THEN 0
            ELSE avg(deviation ** 3) / avg(deviation ** 2) ** 1.5
                 * sqrt(value_count * (value_count - 1)) / (value_count - 2) END AS skew,
       coalesce(abs(skew) > 0.75 AND (is_label OR NOT is_binary), false) AS needs_transform
FROM centred
GROUP BY column_name, is_label
