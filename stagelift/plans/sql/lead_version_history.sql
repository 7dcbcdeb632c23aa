-- The periods of each lead's standard status and project value.
WITH moments AS (
    SELECT DISTINCT ON (uuid, modified_at) uuid, modified_at, status_standardized, project_value
    FROM {{all_cleaned_leads}}
    WHERE uuid <> '' AND modified_at IS NOT NULL
    ORDER BY status_standardized DESC NULLS LAST, project_value DESC NULLS LAST
),
changes AS (
    SELECT * FROM moments
    WINDOW in_order AS (PARTITION BY uuid ORDER BY modified_at)
    QUALIFY row_number() OVER in_order = 1
        OR lag(status_standardized) OVER in_order IS DISTINCT FROM status_standardized
        OR lag(project_value) OVER in_order IS DISTINCT FROM project_value
)
SELECT
    uuid,
    row_number() OVER (PARTITION BY uuid ORDER BY modified_at) AS version,
    status_standardized,
    project_value,
    modified_at AS valid_from,
    lead(modified_at) OVER (PARTITION BY uuid ORDER BY modified_at) AS valid_to
FROM changes
