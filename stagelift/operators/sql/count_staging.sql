-- How many leads are waiting.
SELECT count(*) AS total_leads FROM staging_leads
