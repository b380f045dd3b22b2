-- Percent change of four US indices over ten sessions before each auction date.
-- uses: auctions
WITH bars AS (
    SELECT DISTINCT * FROM index_bars WHERE ticker IN ('^DJI', '^GSPC', '^IXIC', '^SOX')
), ends AS (
    SELECT asof_date, (list(DISTINCT trade_date ORDER BY trade_date DESC))[2:11] AS kept
    FROM (SELECT DISTINCT asof_date FROM auctions)
    LEFT JOIN bars ON trade_date BETWEEN asof_date - 41 AND asof_date - 2
    GROUP BY asof_date
), changes AS (
    SELECT asof_date, latest.ticker,
           (latest.close_price - earliest.close_price) / earliest.close_price * 100 AS percent,
           if(isnan(percent), NULL, round_even(percent * 1000, 0) / 1000) AS change
    FROM ends
    LEFT JOIN bars AS latest ON latest.trade_date = kept[1]
    LEFT JOIN bars AS earliest ON earliest.trade_date = kept[-1] AND earliest.ticker = latest.ticker
)
SELECT asof_date,
       max(change) FILTER (ticker = '^DJI') AS dji_ret_pct,
       max(change) FILTER (ticker = '^GSPC') AS sp500_ret_pct,
       max(change) FILTER (ticker = '^IXIC') AS nasdaq_ret_pct,
       max(change) FILTER (ticker = '^SOX') AS sox_ret_pct
FROM changes
GROUP BY asof_date
