-- Staged leads with a document and a date, before and after the date update.
SELECT count(meeting_date) AS updated_count, count(pdf_date) AS updated_count_after
FROM staging_leads JOIN {{latest_document_dates}} ON pdf_url = uploaded_gcs_path
