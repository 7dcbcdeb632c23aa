-- Leads that the target holds more than once.
SELECT
    uuid,
    count(*) AS copies,
    count(DISTINCT target_leads) AS distinct_rows,
    count(*) FILTER (is_active) AS active_rows,
    min(modified_at) AS first_modified,
    max(modified_at) AS last_modified
FROM target_leads
WHERE uuid <> ''
GROUP BY uuid
HAVING copies > 1
