-- Waiting leads per UTC day, with the running size of the target.
SELECT
    day,
    leads,
    (DATE '2025-03-03' - day)::INTEGER AS age_days,
    (SELECT count(*) FROM target_leads)
        + sum(leads) OVER (ORDER BY day NULLS FIRST)::BIGINT AS target_after
FROM (
    SELECT (modified_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS leads
    FROM staging_leads
    GROUP BY ALL
)
