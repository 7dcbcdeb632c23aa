-- The staged leads dated from all documents.
SELECT uuid, pdf_url, new_date AS meeting_date, outcome <> 'unmatched' AS matched
FROM {{date_change_preview}}
