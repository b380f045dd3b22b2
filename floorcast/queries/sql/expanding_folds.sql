-- The role of each training auction in the five time-ordered validation folds.
-- uses: chronological_split
WITH train AS (
    SELECT *, count(*) OVER () AS total FROM chronological_split WHERE split = 'train'
), folds AS (
    SELECT *, total // 6 AS block, unnest([0, 1, 2, 3, 4]) AS fold FROM train
)
SELECT fold, code, bid_start, pos,
       if(pos < total - (5 - fold) * block, 'train', 'validate') AS fold_role
FROM folds
WHERE block > 0 AND pos < total - (4 - fold) * block
