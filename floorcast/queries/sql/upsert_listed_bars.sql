-- The current bar of each listed security and day, after loading all fetches in batches.
SELECT code, trade_date, bar_id, fetched_at, volume, amount,
       nullif(COLUMNS('_price$|^spread$')::VARCHAR, 'nan')::DOUBLE, trades
FROM listed_bars
QUALIFY 1 = row_number() OVER (PARTITION BY code, trade_date ORDER BY fetched_at DESC, bar_id DESC)
