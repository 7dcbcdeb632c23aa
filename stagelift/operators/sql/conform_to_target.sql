-- The staged leads in the target's columns.
SELECT * FROM target_leads WHERE false
UNION ALL BY NAME
SELECT *, true AS is_active FROM staging_leads
