-- For several limits, the staged leads whose document's date lies further ahead.
WITH dated AS (
    SELECT pdf_url, pdf_date
    FROM staging_leads JOIN {{latest_document_dates}} ON pdf_url = uploaded_gcs_path
),
limits AS (
    SELECT days_ahead, TIMESTAMPTZ '2025-03-03 12:00:00+00' + to_hours(24 * days_ahead) AS horizon
    FROM (SELECT unnest([0, 7, 14, 21, 28, 42, 90, 365]) AS days_ahead)
)
SELECT
    days_ahead,
    (SELECT count(pdf_date) FROM dated) AS dated_leads,
    (SELECT count(*) FROM dated WHERE pdf_date > horizon) AS reset_leads,
    (SELECT count(DISTINCT pdf_url) FROM dated WHERE pdf_date > horizon) AS reset_documents
FROM limits
