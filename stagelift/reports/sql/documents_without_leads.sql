-- Paths that no staged or loaded lead names, U+0000 aside.
SELECT
    uploaded_gcs_path,
    count(*) AS uploads,
    min(uploaded_at) AS first_uploaded_at,
    max(pdf_date) AS pdf_date
FROM raw_documents
ANTI JOIN {{all_cleaned_leads}} ON pdf_url = replace(uploaded_gcs_path, chr(0), '')
WHERE uploaded_gcs_path IS NOT NULL
GROUP BY uploaded_gcs_path
