SELECT
    year,
    CASE
        WHEN agreed.tin IS NULL THEN 'conflict'
        WHEN copy_no > 1 THEN 'repeat'
        WHEN org_sk IS NULL THEN 'no_profile'
        WHEN category = -1 OR 'UNKOWN' IN (region, main_okved_class) THEN 'unknown_group'
        ELSE 'reported'
    END AS fate,
    count(*) AS row_count,
    fsum(delivered.revenue) AS revenue_sum
FROM (
    SELECT *, row_number() OVER (PARTITION BY tin, year) AS copy_no FROM ${valid_revexp}
) AS delivered
LEFT JOIN ${agreed_finance} AS agreed USING (tin, year)
LEFT JOIN ${profile_by_tin} USING (tin, year)
GROUP BY ALL
