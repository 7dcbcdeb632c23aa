-- Project values of active leads by sector and status, with subtotals.
WITH plain AS (
    SELECT translate(
        trim(COLUMNS(['sector', 'status_standardized', 'project_value']), ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    )
    FROM {{export_clean_csv}}
),
valued AS (
    SELECT
        if(sector <> '', sector, 'unknown') AS sector,
        if(status_standardized <> '', status_standardized, 'unknown') AS status_standardized,
        replace(project_value, ',', '') AS written,
        CASE WHEN regexp_full_match(written, '[$]?[0-9]{1,12}([.][0-9]{1,2})?(k|m| million)?')
            THEN regexp_extract(written, '[0-9.]+')::DECIMAL(30, 2)
                * if(written LIKE '%k', 1000, if(written LIKE '%m%', 1000000, 1))
        END AS amount
    FROM plain
)
SELECT
    sector,
    status_standardized,
    count(*) AS leads,
    count(amount) AS valued_leads,
    coalesce(sum(amount), 0)::DECIMAL(38, 2) AS total_value
FROM valued
GROUP BY ROLLUP (sector, status_standardized)
HAVING leads > 0
