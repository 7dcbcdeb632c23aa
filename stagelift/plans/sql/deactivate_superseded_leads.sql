-- Loaded and cleaned staged leads, with every superseded version switched off.
SELECT * REPLACE (
    if(
        uuid <> ''
            AND coalesce(modified_at, '-infinity') < max(modified_at) OVER (PARTITION BY uuid),
        false,
        is_active
    ) AS is_active
)
FROM (
    SELECT * FROM target_leads
    UNION ALL BY NAME
    SELECT *, true AS is_active FROM {{repair_nul_characters}}
)
