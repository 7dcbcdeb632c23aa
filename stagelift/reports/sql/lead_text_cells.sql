-- Every text cell of staging and the target, nulls included, with its row's uuid.
SELECT 'staging_leads' AS table_name, row_uuid, column_name, value
FROM (SELECT * EXCLUDE (meeting_date, created_at, modified_at), uuid AS row_uuid FROM staging_leads)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_uuid))))
UNION ALL
SELECT 'target_leads', row_uuid, column_name, value
FROM (
    SELECT * EXCLUDE (meeting_date, created_at, modified_at, is_active), uuid AS row_uuid
    FROM target_leads
)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_uuid))))
