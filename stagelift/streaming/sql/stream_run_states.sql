-- The state of every logged run at the clock.
SELECT
    run_id,
    min(logged_at) AS first_event_at,
    max(logged_at) AS last_event_at,
    max(step) AS last_step,
    CASE
        WHEN bool_or(level = 'ERROR') THEN 'failed'
        WHEN bool_or(step = 7) THEN 'finished'
        WHEN last_event_at < TIMESTAMPTZ '2025-03-03 11:00:00+00' THEN 'stalled'
        ELSE 'running'
    END AS state
FROM run_log
GROUP BY run_id
