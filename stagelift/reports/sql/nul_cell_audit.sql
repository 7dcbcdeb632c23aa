-- Every staged or loaded cell that holds U+0000.
SELECT
    table_name,
    replace(row_uuid, chr(0), '') AS uuid,
    column_name,
    (length(value) - length(replace(value, chr(0), '')))::INTEGER AS nul_count,
    strpos(value, chr(0))::INTEGER AS first_position,
    replace(value, chr(0), '') = '' AS only_nul
FROM {{lead_text_cells}}
WHERE contains(value, chr(0))
