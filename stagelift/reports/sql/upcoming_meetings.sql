-- Each agency's next three meetings by the corrected dates.
SELECT
    agency_id,
    row_number() OVER (PARTITION BY agency_id ORDER BY meeting_date)::INTEGER AS position,
    meeting_date,
    count(*) AS lead_rows,
    count(DISTINCT uuid) FILTER (uuid <> '') AS distinct_leads
FROM {{repaired_staging}}
WHERE agency_id <> ''
    AND meeting_date >= TIMESTAMPTZ '2025-03-03 12:00:00+00'
    AND meeting_date <= TIMESTAMPTZ '2025-03-31 12:00:00+00'
GROUP BY agency_id, meeting_date
QUALIFY position <= 3
