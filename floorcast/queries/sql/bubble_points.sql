-- A bubble chart of floor price against bid limit, sized by revenue growth.
-- uses: feature_table
SELECT code, bid_start, floor_price AS x_value, max_bid_lots::DOUBLE AS y_value,
       revenue_growth AS size_value,
       if(max(revenue_growth) OVER () > 0,
          greatest(revenue_growth, 0) / max(revenue_growth) OVER () * 50, 8) AS display_size
FROM feature_table
WHERE isfinite(floor_price) AND max_bid_lots IS NOT NULL AND isfinite(revenue_growth)
QUALIFY count(*) OVER () >= 2
