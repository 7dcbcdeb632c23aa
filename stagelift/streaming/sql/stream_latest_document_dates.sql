-- Each document's greatest date, last upload and upload count.
SELECT
    uploaded_gcs_path,
    max(pdf_date) AS pdf_date,
    max(uploaded_at) AS last_uploaded_at,
    count(*) AS uploads
FROM raw_documents
WHERE uploaded_gcs_path IS NOT NULL
GROUP BY uploaded_gcs_path
