-- Per agency, the repaired staged rows that the target holds, lacks or holds too often.
WITH wanted AS (
    SELECT agency_id, struct_pack(*COLUMNS(*)) AS content, count(*) AS s
    FROM {{repaired_staging}}
    GROUP BY ALL
),
held AS (
    SELECT
        struct_pack(*COLUMNS(
            * EXCLUDE (transcript_url, more_info, is_active, audio_gcs_path)
        )) AS content,
        count(*) AS t
    FROM target_leads
    GROUP BY ALL
)
SELECT
    agency_id,
    sum(s)::BIGINT AS staged,
    sum(least(s, coalesce(t, 0)))::BIGINT AS present,
    staged - present AS missing,
    sum(if(t > s, t - s, 0))::BIGINT AS surplus
FROM wanted LEFT JOIN held ON wanted.content IS NOT DISTINCT FROM held.content
GROUP BY agency_id
