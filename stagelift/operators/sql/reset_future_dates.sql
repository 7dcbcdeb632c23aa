-- Document dates beyond the horizon become the start of today.
SELECT
    uploaded_gcs_path,
    pdf_date,
    if(was_reset, TIMESTAMPTZ '2025-03-03 00:00:00+00', pdf_date) AS adjusted_date,
    was_reset
FROM (
    SELECT *, (pdf_date > TIMESTAMPTZ '2025-03-31 12:00:00+00') IS TRUE AS was_reset
    FROM raw_documents
)
