-- Paths with dates on both sides of the horizon.
SELECT *, (SELECT count(*) FROM staging_leads WHERE pdf_url = uploaded_gcs_path) AS staged_leads
FROM (
    SELECT
        uploaded_gcs_path,
        max(pdf_date) AS latest_date,
        max(pdf_date) FILTER (pdf_date <= TIMESTAMPTZ '2025-03-31 12:00:00+00') AS usable_date,
        count(*) FILTER (pdf_date > TIMESTAMPTZ '2025-03-31 12:00:00+00') AS future_rows
    FROM raw_documents
    GROUP BY uploaded_gcs_path
)
WHERE uploaded_gcs_path IS NOT NULL AND latest_date > usable_date
