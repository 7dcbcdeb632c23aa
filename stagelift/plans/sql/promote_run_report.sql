-- The report of an undisturbed promotion.
SELECT
    (SELECT count(*) FROM staging_leads) AS staged,
    nuls.*,
    (SELECT count(*) FROM target_leads) AS target_before,
    (SELECT count(*) FROM {{promote_leads}}) AS target_after,
    (SELECT count(*) FROM staging_leads) AS added,
    'matched' AS verdict,
    0::BIGINT AS staging_left
FROM {{nul_repair_report}} AS nuls
