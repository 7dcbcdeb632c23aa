-- The staged leads that have a meeting date.
SELECT uuid, meeting_date FROM staging_leads WHERE meeting_date IS NOT NULL
