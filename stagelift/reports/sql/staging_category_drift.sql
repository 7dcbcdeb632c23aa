-- Shares of sectors, statuses and agencies in staging and in the target.
SELECT *, sum(abs(staged_share - target_share)) OVER (PARTITION BY column_name) / 2 AS drift
FROM (
    SELECT
        column_name,
        replace(value, chr(0), '') AS value,
        count(*) FILTER (table_name = 'staging_leads') AS staged_rows,
        count(*) FILTER (table_name = 'target_leads') AS target_rows,
        staged_rows / (SELECT nullif(count(*), 0) FROM staging_leads) AS staged_share,
        target_rows / (SELECT nullif(count(*), 0) FROM target_leads) AS target_share
    FROM {{lead_text_cells}}
    WHERE column_name IN ('sector', 'status_standardized', 'agency_id')
    GROUP BY 1, 2
)
