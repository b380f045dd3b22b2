-- Which auctions are for training, for testing and to be predicted.
-- uses: auctions, incomplete_auctions
WITH usable AS (
    SELECT * FROM auctions ANTI JOIN incomplete_auctions USING (code, bid_start)
), completed AS (
    SELECT code, bid_start, row_number() OVER (ORDER BY bid_start, code) - 1 AS pos,
           count(*) OVER () AS total
    FROM usable
    WHERE status = 'all_complete'
)
SELECT code, bid_start,
       CASE WHEN pos < total * 4 // 5 THEN 'train' WHEN pos IS NOT NULL THEN 'test'
            ELSE 'predict' END AS split,
       pos
FROM usable LEFT JOIN completed USING (code, bid_start)
