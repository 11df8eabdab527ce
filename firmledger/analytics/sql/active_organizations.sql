-- The true counts that approx_active_organizations estimates.
WITH register AS (FROM ${valid_smb}),
active AS (
    FROM (
        SELECT tin, region, unnest(generate_series(year(start_date), year(end_date)))::INT AS year
        FROM register
    )
    WHERE year <= (SELECT year(max(start_date)) FROM register)
)
SELECT
    grain,
    if(grain LIKE 'year%', year, 0) AS year,
    if(grain LIKE '%region', region, 'ALL') AS region,
    count(DISTINCT tin) AS organizations
FROM (SELECT *, unnest(['year_region', 'year', 'region', 'total']) AS grain FROM active)
GROUP BY ALL
