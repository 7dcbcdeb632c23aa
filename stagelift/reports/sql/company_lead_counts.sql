-- Active leads and agencies per company as spelt.
WITH pieces AS (
    SELECT lead_number, agency_id, meeting_date, unnest(split(associated_companies, ';')) AS piece
    FROM (SELECT *, row_number() OVER () AS lead_number FROM {{export_clean_csv}})
)
SELECT
    translate(trim(piece, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        AS company,
    count(DISTINCT lead_number) AS lead_rows,
    count(DISTINCT agency_id) FILTER (agency_id <> '') AS agencies,
    max(meeting_date) AS last_meeting
FROM pieces
WHERE company <> ''
GROUP BY company
