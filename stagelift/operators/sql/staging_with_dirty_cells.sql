-- Each staged lead with the number of its text cells that hold U+0000.
SELECT
    *,
    len(list_filter(
        list_value(*COLUMNS(* EXCLUDE (meeting_date, created_at, modified_at))),
        lambda cell: contains(cell, chr(0))
    )) AS cells
FROM staging_leads
