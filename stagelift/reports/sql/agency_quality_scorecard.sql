-- How much repair each agency's staged leads need.
SELECT
    replace(agency_id, chr(0), '') AS agency_id,
    count(*) AS leads,
    sum(cells)::BIGINT AS dirty_cells,
    count(*) FILTER (cells > 0) AS dirty_leads,
    dirty_leads / leads AS dirty_share,
    count(uploaded_gcs_path) AS matched_leads,
    count(*) FILTER (pdf_date > TIMESTAMPTZ '2025-03-31 12:00:00+00') AS reset_leads,
    count(*) FILTER (if(uploaded_gcs_path IS NULL, meeting_date, pdf_date) IS NULL) AS undated_leads
FROM {{staging_with_dirty_cells}}
LEFT JOIN {{latest_document_dates}} ON pdf_url = uploaded_gcs_path
GROUP BY 1
