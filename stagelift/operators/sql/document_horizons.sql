-- Each document date and the instant 28 times 24 hours later.
SELECT pdf_date, pdf_date + to_hours(28 * 24) AS horizon FROM raw_documents
