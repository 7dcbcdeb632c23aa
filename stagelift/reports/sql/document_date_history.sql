-- The periods of each document's latest date.
WITH running AS (
    SELECT
        uploaded_gcs_path,
        uploaded_at,
        max(pdf_date) OVER (PARTITION BY uploaded_gcs_path ORDER BY uploaded_at) AS pdf_date
    FROM raw_documents
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT
    uploaded_gcs_path,
    row_number() OVER in_order AS version,
    pdf_date,
    valid_from,
    lead(valid_from) OVER in_order AS valid_to
FROM (SELECT uploaded_gcs_path, pdf_date, min(uploaded_at) AS valid_from FROM running GROUP BY ALL)
WINDOW in_order AS (PARTITION BY uploaded_gcs_path ORDER BY valid_from)
