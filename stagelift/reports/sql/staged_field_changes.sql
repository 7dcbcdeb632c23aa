-- Text fields in which a lead's newest staged and newest loaded versions differ.
WITH newest_loaded AS (
    SELECT DISTINCT ON (uuid) *
    FROM (
        SELECT * EXCLUDE (transcript_url, more_info, is_active, audio_gcs_path)
        FROM {{cleaned_target}}
    )
    WHERE uuid <> ''
    ORDER BY modified_at DESC NULLS LAST, COLUMNS(*) DESC NULLS LAST
),
fields AS (
    SELECT side, uuid, coalesce(modified_at, '-infinity') AS changed, column_name, value
    FROM (
        SELECT 'loaded' AS side, * FROM newest_loaded
        UNION ALL
        SELECT 'staged', * FROM {{newest_staged_leads}}
    )
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        COLUMNS(* EXCLUDE (side, uuid, meeting_date, created_at, modified_at))
    ))
)
SELECT
    uuid,
    column_name,
    loaded.value AS loaded_value,
    staged.value AS staged_value,
    staged.changed < loaded.changed AS stale
FROM fields AS loaded JOIN fields AS staged USING (uuid, column_name)
WHERE loaded.side = 'loaded'
    AND staged.side = 'staged'
    AND loaded.value IS DISTINCT FROM staged.value
