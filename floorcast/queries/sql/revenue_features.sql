-- The stored table of each auction's revenue level, growth, volatility and trend.
-- uses: auctions, revenue_months_asof
WITH steps AS (
    SELECT *, lead(revenue) OVER (PARTITION BY code, bid_start ORDER BY months_back) AS previous
    FROM revenue_months_asof
), complete AS (
    SELECT code, bid_start,
           max(revenue) FILTER (months_back = 0) AS rev_latest,
           max(yoy) FILTER (months_back = 0) AS rev_yoy,
           max((revenue - previous) / abs(previous)) FILTER (months_back = 0) AS rev_mom,
           if(min(revenue) <= 0, 0,
              corr(ln(if(revenue > 0, revenue, 1)), months_back) ** 2) AS rev_trend_r2,
           if(avg(revenue) = 0, 0, stddev_pop(revenue) / abs(avg(revenue))) AS rev_cv,
           count(*) FILTER (revenue > previous) / 4 AS rev_up_share
    FROM steps
    GROUP BY code, bid_start
    HAVING count(revenue) = 5 AND rev_yoy IS NOT NULL
)
SELECT code, bid_start, rev_latest, rev_yoy,
       round_even(nullif(COLUMNS('rev_(mom|trend_r2|cv|up_share)'), 'nan') * 1000, 0) / 1000
FROM auctions LEFT JOIN complete USING (code, bid_start)
