SELECT
    org_sk, year, category, region, revenue, employees_count,
    count(*) OVER stratum AS stratum_size,
    stratum_size / ((stratum_size + 49) // 50) AS weight
FROM ${org_year_profile}
WINDOW stratum AS (PARTITION BY year, category, region)
QUALIFY row_number() OVER (stratum ORDER BY org_sk) <= (stratum_size + 49) // 50
