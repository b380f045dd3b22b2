-- The stored table of each listed auction's first session and its three markups.
-- uses: first_sessions
SELECT * EXCLUDE (bar_id) FROM first_sessions
