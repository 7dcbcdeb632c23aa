-- The target with the repaired staged leads that it lacks, dates aside.
WITH held AS (
    SELECT struct_pack(*COLUMNS(
        * EXCLUDE (meeting_date, transcript_url, more_info, is_active, audio_gcs_path)
    )) AS content
    FROM target_leads
),
staged AS (
    SELECT *, struct_pack(*COLUMNS(* EXCLUDE (meeting_date))) AS content FROM {{repaired_staging}}
)
SELECT * FROM target_leads
UNION ALL BY NAME
SELECT staged.* EXCLUDE (content), true AS is_active
FROM staged ANTI JOIN held ON staged.content IS NOT DISTINCT FROM held.content
