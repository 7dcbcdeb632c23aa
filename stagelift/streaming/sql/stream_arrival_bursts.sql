-- Each agency's staged leads in bursts that a pause of over 30 minutes ends.
WITH marked AS (
    SELECT
        agency_id,
        modified_at,
        modified_at > lag(modified_at) OVER (PARTITION BY agency_id ORDER BY modified_at)
            + INTERVAL 30 MINUTES AS after_pause
    FROM {{repair_nul_characters}}
    WHERE agency_id <> '' AND modified_at IS NOT NULL
)
SELECT agency_id, min(modified_at) AS first_at, max(modified_at) AS last_at, count(*) AS leads
FROM (
    SELECT
        *,
        count(*) FILTER (after_pause) OVER (PARTITION BY agency_id ORDER BY modified_at) AS burst
    FROM marked
)
GROUP BY agency_id, burst
