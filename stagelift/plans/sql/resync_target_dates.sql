-- The target with leads dated anew whose document was registered after their last change.
SELECT target_leads.* REPLACE (
    CASE
        WHEN NOT EXISTS (
            SELECT 1 FROM raw_documents AS upload
            WHERE upload.uploaded_gcs_path = pdf_url AND upload.uploaded_at > modified_at
        ) THEN meeting_date
        WHEN pdf_date > TIMESTAMPTZ '2025-03-31 12:00:00+00'
            THEN TIMESTAMPTZ '2025-03-03 00:00:00+00'
        ELSE pdf_date
    END AS meeting_date
)
FROM target_leads
LEFT JOIN {{latest_document_dates}} ON pdf_url = uploaded_gcs_path
