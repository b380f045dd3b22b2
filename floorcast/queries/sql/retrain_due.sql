-- Whether enough auctions have completed since the last logged training to train again.
WITH counts AS (
    SELECT (SELECT count(*) FROM bid_info WHERE status = 'all_complete') AS completed_count,
           coalesce((SELECT completed_count FROM training_runs
                     ORDER BY trained_at DESC, attempt_id DESC LIMIT 1), 0) AS last_count
)
SELECT *, completed_count - last_count AS new_count, new_count >= 20 AS due FROM counts
