-- The counts and the verdict of every logged run.
SELECT
    run_id,
    first(row_count ORDER BY event_id DESC) FILTER (level = 'INFO' AND step = 1) AS staged,
    first(row_count ORDER BY event_id DESC) FILTER (level = 'INFO' AND step = 4) AS target_before,
    first(row_count ORDER BY event_id DESC) FILTER (level = 'INFO' AND step = 6) AS target_after,
    target_after - target_before AS added,
    CASE
        WHEN staged IS NULL OR added IS NULL THEN 'unverifiable'
        WHEN added = staged THEN 'matched'
        ELSE 'mismatch'
    END AS verdict
FROM run_log
GROUP BY run_id
