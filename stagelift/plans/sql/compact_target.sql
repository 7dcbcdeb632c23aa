-- The newest row of each loaded lead, and one of each distinct row without a uuid.
(
    SELECT DISTINCT ON (uuid) *
    FROM target_leads
    WHERE uuid <> ''
    ORDER BY modified_at DESC NULLS LAST, COLUMNS(*) DESC NULLS LAST
)
UNION ALL
SELECT DISTINCT * FROM target_leads WHERE uuid IS NULL OR uuid = ''
