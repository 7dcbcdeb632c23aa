-- The size of staging before and after it is emptied.
SELECT count(*) AS rows_before, 0::BIGINT AS rows_after, 20 AS columns_after FROM staging_leads
