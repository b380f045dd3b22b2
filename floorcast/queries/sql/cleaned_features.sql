-- The assembled features after capping and filling, which commute.
-- uses: assemble_features, cap_growth, fill_market_gaps
WITH market AS (
    SELECT code, bid_start, COLUMNS('_net$|_chg$|_volume$'),
           sign(COLUMNS('_ret_pct$')) * least(abs(COLUMNS('_ret_pct$')), 10)
    FROM fill_market_gaps
), rates AS (
    SELECT code, bid_start, COLUMNS('_growth$|^ro[ea]$|^rev_') FROM cap_growth
), unchanged AS (
    SELECT COLUMNS(lambda name: NOT regexp_matches(
        name, '_net$|_chg$|_volume$|_ret_pct$|_growth$|^ro[ea]$|^rev_(yoy|mom|up_share)$'))
    FROM assemble_features
)
SELECT * FROM assemble_features WHERE false
UNION ALL BY NAME
SELECT * FROM unchanged JOIN rates USING (code, bid_start) JOIN market USING (code, bid_start)
