-- The staged leads, dated from their latest documents.
SELECT staged.* REPLACE (
    CASE
        WHEN uploaded_gcs_path IS NULL THEN meeting_date
        WHEN pdf_date > TIMESTAMPTZ '2025-03-31 12:00:00+00'
            THEN TIMESTAMPTZ '2025-03-03 00:00:00+00'
        ELSE pdf_date
    END AS meeting_date
)
FROM staging_leads AS staged
LEFT JOIN {{latest_document_dates}} ON pdf_url = uploaded_gcs_path
