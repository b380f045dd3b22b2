-- Which logged challengers beat the reigning champion by over 5%, and the score after each.
WITH RECURSIVE attempts AS (
    SELECT attempt_id, label_name, trained_at, nullif(recorded_rmse::VARCHAR, 'nan')::DOUBLE AS recorded_rmse,
           row_number() OVER (PARTITION BY label_name ORDER BY trained_at, attempt_id) AS turn
    FROM training_runs
), reigns AS (
    SELECT DISTINCT label_name, 1::BIGINT AS turn, NULL::DOUBLE AS champion FROM attempts
    UNION ALL
    SELECT label_name, turn + 1,
           if(isfinite(recorded_rmse) AND coalesce(recorded_rmse < 0.95 * champion, true),
              recorded_rmse, champion)
    FROM reigns JOIN attempts USING (label_name, turn)
)
SELECT attempt_id, label_name, trained_at, recorded_rmse, champion AS champion_before,
       coalesce(isfinite(recorded_rmse), false) AND coalesce(recorded_rmse < 0.95 * champion, true)
           AS promoted,
       if(promoted, recorded_rmse, champion) AS champion_after
FROM attempts JOIN reigns USING (label_name, turn)
