-- The loaded leads without U+0000. The empty first branch fixes the column order.
SELECT * FROM target_leads WHERE false
UNION ALL BY NAME
SELECT
    replace(COLUMNS(* EXCLUDE (meeting_date, created_at, modified_at, is_active)), chr(0), ''),
    meeting_date,
    created_at,
    modified_at,
    is_active
FROM target_leads
