-- The growth and return features clipped so that no outlier dominates, with a count of cuts.
-- uses: assemble_features
WITH rates AS (
    SELECT code, bid_start, COLUMNS('_growth$|^ro[ea]$|^rev_(yoy|mom|up_share)$|_ret_pct$')
    FROM assemble_features
)
SELECT code, bid_start,
       sign(COLUMNS(* EXCLUDE (code, bid_start))) * least(abs(COLUMNS(* EXCLUDE (code, bid_start))), 10),
       len(list_filter([*COLUMNS(* EXCLUDE (code, bid_start))], lambda rate: abs(rate) > 10))::INT
           AS capped_count
FROM rates
