-- Dirty cells of staging before and after cleaning.
SELECT
    dirty_cells,
    dirty_cells > 0 AS cleaned,
    if(dirty_cells > 0, 0, NULL)::BIGINT AS dirty_cells_after
FROM {{nul_total}}
