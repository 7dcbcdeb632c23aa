-- Leads that only their date kept out at the clock, and whose date passes 28 days later.
WITH dated_again AS (
    SELECT held.* REPLACE (
        CASE
            WHEN uploaded_gcs_path IS NULL THEN meeting_date
            WHEN pdf_date > TIMESTAMPTZ '2025-04-28 12:00:00+00'
                THEN TIMESTAMPTZ '2025-03-31 00:00:00+00'
            ELSE pdf_date
        END AS meeting_date
    )
    FROM {{repaired_staging}} AS held
    LEFT JOIN {{latest_document_dates}} ON pdf_url = uploaded_gcs_path
    WHERE (held.meeting_date <= TIMESTAMPTZ '2025-03-31 12:00:00+00') IS NOT TRUE
)
SELECT *
FROM dated_again SEMI JOIN agencies USING (agency_id)
WHERE uuid <> '' AND meeting_date <= TIMESTAMPTZ '2025-04-28 12:00:00+00'
