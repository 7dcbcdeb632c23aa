-- The newest cleaned version of each streamed lead.
SELECT * FROM {{newest_staged_leads}}
