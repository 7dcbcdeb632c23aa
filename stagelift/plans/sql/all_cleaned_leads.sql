-- Staged and loaded leads together, without U+0000.
SELECT * FROM {{cleaned_target}}
UNION ALL BY NAME
SELECT * FROM {{repair_nul_characters}}
