-- The staged leads as stored.
SELECT * FROM staging_leads
