-- Percent change and mean volume of the two home indices before each auction date.
-- uses: auctions
WITH kept AS (
    SELECT *
    FROM (SELECT DISTINCT asof_date FROM auctions)
    LEFT JOIN (SELECT DISTINCT * FROM index_bars WHERE ticker IN ('^TWII', '^TWOII'))
        ON trade_date BETWEEN asof_date - 40 AND asof_date - 1
    QUALIFY row_number() OVER (PARTITION BY asof_date, ticker ORDER BY trade_date DESC) <= 10
), by_ticker AS (
    SELECT asof_date, ticker,
           arg_min_null(adj_close, trade_date) AS earliest,
           arg_max_null(adj_close, trade_date) AS latest,
           (latest - earliest) / earliest * 100 AS percent,
           if(isnan(percent), NULL, round_even(percent * 1000, 0) / 1000) AS change,
           round_even(avg(volume), 0) AS mean_volume
    FROM kept
    GROUP BY asof_date, ticker
)
SELECT asof_date,
       max(change) FILTER (ticker = '^TWII') AS taiex_ret_pct,
       max(mean_volume) FILTER (ticker = '^TWII') AS taiex_avg_volume,
       max(change) FILTER (ticker = '^TWOII') AS otc_ret_pct,
       max(mean_volume) FILTER (ticker = '^TWOII') AS otc_avg_volume
FROM by_ticker
GROUP BY asof_date
