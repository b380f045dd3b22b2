-- The current notice of every first-listing auction that has not been cancelled.
-- uses: live_notices
SELECT * EXCLUDE (payload_id) FROM live_notices
