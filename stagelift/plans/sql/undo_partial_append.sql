-- The target after each staged row has cancelled at most one equal row.
SELECT * FROM target_leads
EXCEPT ALL
SELECT * FROM {{conform_to_target}}
