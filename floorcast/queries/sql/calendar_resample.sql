-- The mean, sum and median of every feature and label by year, quarter and month.
-- uses: feature_values
WITH months AS (
    SELECT column_name,
           unnest(generate_series(date_trunc('month', min(bid_start)), max(bid_start),
                                  INTERVAL 1 MONTH))::DATE AS day
    FROM feature_values
    GROUP BY column_name
), dated AS (
    SELECT column_name, bid_start AS day, x FROM feature_values
    UNION ALL
    SELECT column_name, day, NULL FROM months
), labelled AS (
    SELECT column_name, unnest(['year', 'quarter', 'month']) AS period_unit,
           unnest([strftime(day, '%Y'), year(day) || 'Q' || quarter(day), strftime(day, '%Y-%m')])
               AS period_label,
           x
    FROM dated
)
SELECT column_name, period_unit, period_label, count(x) AS value_count, avg(x) AS mean_value,
       coalesce(sum(x), 0) AS sum_value, median(x) AS median_value
FROM labelled
GROUP BY ALL
