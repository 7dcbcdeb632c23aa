-- Each loaded lead dated from the uploads known at its creation.
WITH known AS (
    SELECT pdf_url, created_at, count(*) AS uploads, max(pdf_date) AS latest
    FROM (SELECT DISTINCT pdf_url, created_at FROM target_leads)
    JOIN raw_documents ON uploaded_gcs_path = pdf_url AND uploaded_at <= created_at
    GROUP BY ALL
)
SELECT
    uuid,
    created_at,
    meeting_date,
    coalesce(uploads, 0) AS known_uploads,
    CASE
        WHEN uploads IS NULL THEN meeting_date
        WHEN latest > created_at + to_hours(28 * 24)
            THEN date_trunc('day', created_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC'
        ELSE latest
    END AS replayed_date
FROM target_leads LEFT JOIN known USING (pdf_url, created_at)
