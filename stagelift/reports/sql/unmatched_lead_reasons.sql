-- Staged URLs that equal no path, with the first relaxation under which they do.
WITH forms AS (
    SELECT
        text,
        text IN (SELECT uploaded_gcs_path FROM raw_documents) AS is_path,
        replace(text, chr(0), '') AS no_nul,
        trim(no_nul, ' ') AS no_spaces,
        translate(no_spaces, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS no_case
    FROM (
        SELECT pdf_url AS text FROM staging_leads UNION SELECT uploaded_gcs_path FROM raw_documents
    )
),
paths AS (SELECT * FROM forms WHERE is_path),
unmatched AS (
    SELECT
        pdf_url,
        leads,
        (url.no_spaces <> '') IS TRUE AS has_url,
        (SELECT min(text) FROM paths WHERE paths.no_nul = url.no_nul) AS by_nul,
        (SELECT min(text) FROM paths WHERE paths.no_spaces = url.no_spaces) AS by_spaces,
        (SELECT min(text) FROM paths WHERE paths.no_case = url.no_case) AS by_case
    FROM (SELECT pdf_url, count(*) AS leads FROM staging_leads GROUP BY pdf_url)
    JOIN forms AS url ON url.text IS NOT DISTINCT FROM pdf_url
    WHERE url.is_path IS NOT TRUE
)
SELECT
    pdf_url,
    leads,
    CASE
        WHEN NOT has_url THEN 'no_url'
        WHEN by_nul IS NOT NULL THEN 'nul'
        WHEN by_spaces IS NOT NULL THEN 'spaces'
        WHEN by_case IS NOT NULL THEN 'case'
        ELSE 'no_document'
    END AS reason,
    if(has_url, coalesce(by_nul, by_spaces, by_case), NULL) AS suggested_path
FROM unmatched
