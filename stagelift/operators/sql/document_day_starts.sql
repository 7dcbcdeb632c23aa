-- Each document date and the start of its UTC day.
SELECT pdf_date, date_trunc('day', pdf_date AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS day_start
FROM raw_documents
