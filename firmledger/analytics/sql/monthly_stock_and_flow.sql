WITH months AS (FROM ${covered_months})
SELECT
    own.month_start, own.region, own.category,
    count(*) AS active,
    count(*) - count(earlier.tin) AS entered,
    count(*) - count(later.tin) AS leaving
FROM months AS own
LEFT JOIN months AS earlier
    ON earlier.tin = own.tin AND earlier.month_start = own.month_start - INTERVAL 1 MONTH
LEFT JOIN months AS later
    ON later.tin = own.tin AND later.month_start = own.month_start + INTERVAL 1 MONTH
WHERE own.month_start <= (SELECT max(start_dt) FROM months)
GROUP BY ALL
