-- How many leads have been loaded.
SELECT count(*) AS total_leads FROM target_leads
