-- Auctions and mean winning markup by underwriter and year, asked in parameterised SQL.
-- uses: register_rows, settings
SELECT underwriter, year(listing_date)::INT AS listing_year, count(*) AS row_count,
       sum(offered_lots)::BIGINT AS offered_lots,
       avg(CASE WHEN floor_price > 0 THEN avg_win_price / floor_price - 1 END) AS mean_markup
FROM register_rows
WHERE status = 'all_complete' AND listing_date <= (SELECT run_date FROM settings)
GROUP BY ALL
