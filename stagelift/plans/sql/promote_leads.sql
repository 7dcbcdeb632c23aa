-- The target after a promotion.
SELECT * FROM target_leads
UNION ALL BY NAME
SELECT *, true AS is_active FROM {{repaired_staging}}
