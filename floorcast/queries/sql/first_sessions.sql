-- Each listed auction with its first bar, if any, and its labels.
-- uses: auctions, settings, upsert_listed_bars
WITH unrounded AS (
    SELECT auctions.code, bid_start, listing_date, trade_date, bar_id,
           bar_id IS NOT NULL AND floor_price > 0 AND copies = 1 AS trusted,
           bar.* EXCLUDE (code, trade_date, bar_id, fetched_at),
           if(trusted, avg_win_price / floor_price - 1, NULL) AS avg_markup,
           if(trusted, min_win_price / floor_price - 1, NULL) AS min_markup,
           if(trusted, close_price / floor_price - 1, NULL) AS profit_rate
    FROM auctions
    LEFT JOIN upsert_listed_bars AS bar
        ON bar.code = auctions.code AND trade_date BETWEEN listing_date AND listing_date + 7
    WHERE listing_date <= (SELECT run_date FROM settings)
    QUALIFY 1 = row_number() OVER (PARTITION BY auctions.code, bid_start ORDER BY trade_date)
)
SELECT code, bid_start, listing_date, trade_date, bar_id,
       round_even(
           COLUMNS(* EXCLUDE (code, bid_start, listing_date, trade_date, bar_id, trusted))::DOUBLE
           * 1000, 0) / 1000
FROM unrounded
