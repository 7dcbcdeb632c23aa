-- What the date update would do to each staged lead.
SELECT
    uuid,
    pdf_url,
    meeting_date AS old_date,
    CASE
        WHEN uploaded_gcs_path IS NULL THEN meeting_date
        WHEN pdf_date > TIMESTAMPTZ '2025-03-31 12:00:00+00'
            THEN TIMESTAMPTZ '2025-03-03 00:00:00+00'
        ELSE pdf_date
    END AS new_date,
    CASE
        WHEN uploaded_gcs_path IS NULL THEN 'unmatched'
        WHEN pdf_date > TIMESTAMPTZ '2025-03-31 12:00:00+00' THEN 'reset'
        WHEN old_date IS NOT DISTINCT FROM new_date THEN 'unchanged'
        WHEN new_date IS NULL THEN 'erased'
        WHEN old_date IS NULL THEN 'filled'
        ELSE 'moved'
    END AS outcome
FROM staging_leads LEFT JOIN {{latest_document_dates}} ON pdf_url = uploaded_gcs_path
