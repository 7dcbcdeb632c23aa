-- Each document's latest date, and what the uploads from February 2025 on did to it.
SELECT
    uploaded_gcs_path,
    max(pdf_date) AS pdf_date,
    CASE
        WHEN bool_and(is_new) THEN 'inserted'
        WHEN max(pdf_date) IS DISTINCT FROM max(pdf_date) FILTER (NOT is_new) THEN 'raised'
        ELSE 'kept'
    END AS action
FROM (
    SELECT *, (uploaded_at >= TIMESTAMPTZ '2025-02-01 00:00:00+00') IS TRUE AS is_new
    FROM raw_documents
)
WHERE uploaded_gcs_path IS NOT NULL
GROUP BY uploaded_gcs_path
