-- A profile of every column of staging and the target.
WITH cells AS (
    SELECT table_name, column_name, value AS text FROM {{lead_text_cells}}
    UNION ALL BY NAME
    SELECT table_name, column_name, instant
    FROM (
        SELECT 'staging_leads' AS table_name, meeting_date, created_at, modified_at
        FROM staging_leads
        UNION ALL
        SELECT 'target_leads', meeting_date, created_at, modified_at FROM target_leads
    )
    UNPIVOT INCLUDE NULLS (instant FOR column_name IN (meeting_date, created_at, modified_at))
    UNION ALL BY NAME
    SELECT 'target_leads' AS table_name, 'is_active' AS column_name, is_active AS flag
    FROM target_leads
),
described AS (
    SELECT 'staging_leads' AS table_name, column_name, column_type FROM (DESCRIBE staging_leads)
    UNION ALL
    SELECT 'target_leads', column_name, column_type FROM (DESCRIBE target_leads)
)
SELECT
    table_name,
    column_name,
    count(cells.column_name) AS row_count,
    row_count - count(text) - count(instant) - count(flag) AS null_count,
    count(DISTINCT text) + count(DISTINCT instant) + count(DISTINCT flag) AS distinct_count,
    if(
        column_type = 'VARCHAR',
        count(*) FILTER (replace(replace(text, chr(0), ''), ' ', '') = ''),
        NULL
    ) AS blank_count,
    max(length(text))::INTEGER AS max_length,
    min(instant) AS min_time,
    max(instant) AS max_time
FROM described LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, column_type
