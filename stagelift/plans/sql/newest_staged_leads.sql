-- The newest cleaned version of each staged lead.
SELECT DISTINCT ON (uuid) *
FROM {{repair_nul_characters}}
WHERE uuid <> ''
ORDER BY modified_at DESC NULLS LAST, COLUMNS(*) DESC NULLS LAST
