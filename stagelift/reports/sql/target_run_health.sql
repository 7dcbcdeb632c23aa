-- How the logged runs of each target went.
WITH runs AS (
    SELECT
        target_name,
        drained,
        bool_or(level = 'ERROR') AS failed,
        min(logged_at) AS started_at,
        max(if(drained, started_at, NULL)) OVER (PARTITION BY target_name) AS drained_at
    FROM run_log JOIN {{run_sequence_audit}} USING (target_name, run_id)
    GROUP BY target_name, run_id, drained
)
SELECT
    target_name,
    count(*) AS runs,
    count(*) FILTER (drained) AS drained_runs,
    count(*) FILTER (failed) AS failed_runs,
    max(started_at) AS last_run_at,
    max(drained_at) AS last_drained_run_at,
    count(*) FILTER (drained_at IS NULL OR started_at > drained_at) AS runs_since_drained,
    (
        SELECT first(error_text ORDER BY logged_at DESC, event_id DESC)
        FROM run_log
        WHERE run_log.target_name = runs.target_name AND level = 'ERROR'
    ) AS last_error
FROM runs
GROUP BY target_name
