-- Per agency, the loaded leads that meet from July 2024 on and those with a document.
SELECT
    agency_id,
    count(*) AS leads,
    count(*) FILTER (pdf_url IN (SELECT uploaded_gcs_path FROM raw_documents)) AS with_document
FROM target_leads
WHERE meeting_date >= TIMESTAMPTZ '2024-07-01 00:00:00+00'
GROUP BY agency_id
