-- Each repaired staged lead with the reasons for which it is set aside.
SELECT *, reasons = '' AS accepted
FROM (
    SELECT
        uuid,
        agency_id,
        meeting_date,
        concat_ws(
            ',',
            if(uuid <> '', NULL, 'no_uuid'),
            if(agency_id IN (SELECT agency_id FROM agencies), NULL, 'unknown_agency'),
            if(meeting_date IS NULL, 'no_date', NULL),
            if(meeting_date > TIMESTAMPTZ '2025-03-31 12:00:00+00', 'future_date', NULL)
        ) AS reasons
    FROM {{repaired_staging}}
)
