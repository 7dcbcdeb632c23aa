-- The greatest date of each document path.
SELECT uploaded_gcs_path, max(pdf_date) AS pdf_date FROM raw_documents GROUP BY uploaded_gcs_path
