-- Each staged lead with the clock of the run.
SELECT uuid, TIMESTAMPTZ '2025-03-03 12:00:00+00' AS as_of FROM staging_leads
