-- The target with the unrepaired staged leads appended.
SELECT * FROM target_leads
UNION ALL
SELECT * FROM {{conform_to_target}}
