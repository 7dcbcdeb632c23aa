-- Failures and exact quantiles of the duration of each step.
WITH ends AS (SELECT DISTINCT ON (run_id, step) * FROM run_log ORDER BY event_id DESC),
timed AS (
    SELECT
        this.step,
        this.level,
        if(
            this.level = 'INFO' AND earlier.level = 'INFO',
            epoch_us(this.logged_at) - epoch_us(earlier.logged_at),
            NULL
        ) AS duration
    FROM ends AS this
    LEFT JOIN ends AS earlier
        ON earlier.run_id = this.run_id AND earlier.step = this.step::BIGINT - 1
)
SELECT
    * EXCLUDE (sorted),
    sorted[(timed_runs + 1) // 2] AS median_us,
    sorted[(95 * timed_runs + 99) // 100] AS p95_us,
    sorted[timed_runs] AS max_us
FROM (
    SELECT
        step,
        count(*) AS runs,
        count(*) FILTER (level = 'ERROR') AS failures,
        count(duration) AS timed_runs,
        list(duration ORDER BY duration NULLS LAST) AS sorted
    FROM timed
    GROUP BY step
)
