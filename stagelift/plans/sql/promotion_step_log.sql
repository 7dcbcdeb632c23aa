-- The seven events of an undisturbed promotion.
SELECT
    unnest([1, 2, 3, 4, 5, 6, 7]) AS step,
    'INFO' AS level,
    unnest([staged, NULL, dirty_cells, target_before, NULL, target_after, NULL]) AS row_count,
    NULL::VARCHAR AS error_text
FROM {{promote_run_report}}
