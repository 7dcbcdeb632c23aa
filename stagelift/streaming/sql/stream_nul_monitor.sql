-- Dirty staged leads in 24-hour periods that start every six hours.
SELECT
    (time_bucket(INTERVAL 6 HOURS, modified_at AT TIME ZONE 'UTC') - to_hours(hours_back))
        AT TIME ZONE 'UTC' AS period_start,
    count(*) AS leads,
    sum(cells)::BIGINT AS dirty_cells,
    count(*) FILTER (cells > 0) AS dirty_leads
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM {{staging_with_dirty_cells}})
WHERE modified_at IS NOT NULL
GROUP BY period_start
