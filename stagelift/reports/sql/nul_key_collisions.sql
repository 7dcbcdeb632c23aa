-- Staged ids and URLs that become equal once U+0000 is stripped.
SELECT
    column_name,
    replace(value, chr(0), '') AS cleaned_value,
    count(DISTINCT value) AS variants,
    count(*) AS leads,
    count(*) FILTER (contains(value, chr(0))) AS dirty_leads
FROM {{lead_text_cells}}
WHERE table_name = 'staging_leads' AND column_name IN ('uuid', 'pdf_url', 'agency_id')
GROUP BY column_name, cleaned_value
HAVING variants > 1
