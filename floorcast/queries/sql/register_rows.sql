-- The landed register with NaN as null. The test goes through text because Parquet statistics
-- leave NaN out, from which DuckDB concludes that isnan is false.
SELECT * REPLACE (
    nullif(floor_price::VARCHAR, 'nan')::DOUBLE AS floor_price,
    nullif(total_awarded::VARCHAR, 'nan')::DOUBLE AS total_awarded,
    nullif(award_fee_pct::VARCHAR, 'nan')::DOUBLE AS award_fee_pct,
    nullif(min_win_price::VARCHAR, 'nan')::DOUBLE AS min_win_price,
    nullif(max_win_price::VARCHAR, 'nan')::DOUBLE AS max_win_price,
    nullif(avg_win_price::VARCHAR, 'nan')::DOUBLE AS avg_win_price,
    nullif(offer_price::VARCHAR, 'nan')::DOUBLE AS offer_price)
FROM bid_info
