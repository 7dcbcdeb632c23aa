-- The loaded leads summarised by UTC meeting month.
SELECT
    coalesce(strftime(meeting_date AT TIME ZONE 'UTC', '%Y-%m'), 'undated') AS month,
    count(*) AS leads,
    count(*) FILTER (is_active) AS active_leads,
    min(meeting_date) AS first_meeting,
    max(meeting_date) AS last_meeting
FROM target_leads
GROUP BY ALL
