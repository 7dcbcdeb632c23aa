-- The target with the newest staged version of each lead merged in.
WITH newest AS {{newest_staged_leads}},
held AS (
    SELECT
        target_leads.*,
        coalesce(target_leads.modified_at, '-infinity') < newest.modified_at AS outdated
    FROM target_leads LEFT JOIN newest USING (uuid)
)
SELECT * EXCLUDE (outdated) FROM held WHERE outdated IS NOT TRUE
UNION ALL BY NAME
SELECT newest.*, transcript_url, more_info, is_active, audio_gcs_path
FROM held JOIN newest USING (uuid)
WHERE outdated
UNION ALL BY NAME
SELECT *, true AS is_active FROM newest ANTI JOIN target_leads USING (uuid)
