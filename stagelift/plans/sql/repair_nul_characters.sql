-- The staged leads without U+0000. The empty first branch fixes the column order.
SELECT * FROM staging_leads WHERE false
UNION ALL BY NAME
SELECT
    replace(COLUMNS(* EXCLUDE (meeting_date, created_at, modified_at)), chr(0), ''),
    meeting_date,
    created_at,
    modified_at
FROM staging_leads
