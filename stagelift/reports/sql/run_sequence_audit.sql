-- Each logged run against the one before it on the same target.
WITH runs AS (
    SELECT
        target_name,
        run_id,
        min(logged_at) AS started_at,
        first(row_count ORDER BY event_id DESC) FILTER (level = 'INFO' AND step = 1) AS staged,
        first(row_count ORDER BY event_id DESC) FILTER (level = 'INFO' AND step = 4) AS was,
        first(row_count ORDER BY event_id DESC) FILTER (level = 'INFO' AND step = 6) AS became,
        bool_or(level = 'INFO' AND step = 5) AS appended,
        (bool_or(level = 'INFO' AND step = 7) AND became - was = staged) IS TRUE AS drained
    FROM run_log
    GROUP BY target_name, run_id
)
SELECT
    target_name,
    run_id,
    lag(run_id) OVER in_order AS previous_run_id,
    drained,
    was - lag(became) OVER in_order AS outside_rows,
    appended AND lag(appended AND NOT drained, 1, false) OVER in_order AS appended_again
FROM runs
WINDOW in_order AS (PARTITION BY target_name ORDER BY started_at, run_id)
