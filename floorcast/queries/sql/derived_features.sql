-- Missing-data flags and the issuer, season, flow, heat, quality and price-gap features.
-- uses: cleaned_features
SELECT code, bid_start,
       (list_count([*COLUMNS('_growth$|^(roe|roa|bvps|debt_ratio|eps)$')]) < 12)::INT
           AS fin_stmts_missing,
       (list_count([*COLUMNS('^rev_')]) < 6)::INT AS revenue_info_missing,
       (list_count([*COLUMNS('^last_|_10d$')]) < 11)::INT AS history_price_info_missing,
       coalesce(upper(security_name) LIKE '%-KY', false)::INT AS is_ky,
       (month(bid_start) >= 10)::INT AS is_q4,
       (listing_date - bid_start)::INT AS days_to_listing,
       round_even(nullif(margin_lots_chg / taiex_avg_volume, 'nan') * 1000, 0) / 1000
           AS margin_ratio,
       round_even(nullif((foreign_net + trust_net + dealer_net) / taiex_avg_volume, 'nan') * 1000, 0)
           / 1000 AS inst_ratio,
       round_even(nullif(last_amount / avg_amount_10d, 'nan') * 1000, 0) / 1000 AS market_heat,
       round_even(roe * roe_growth * 1000, 0) / 1000 AS roe_quality,
       nullif(last_price / floor_price, 'nan') - 1 AS gap_pct
FROM cleaned_features
