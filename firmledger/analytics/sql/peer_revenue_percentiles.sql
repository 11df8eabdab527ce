SELECT
    org_sk, year, category, revenue,
    count(*) OVER (PARTITION BY year, category) AS peers,
    rank() OVER by_revenue - 1 AS lower_peers,
    percent_rank() OVER by_revenue AS percentile,
    (1 + 10 * lower_peers // peers)::INT AS decile
FROM ${org_year_profile}
WHERE revenue IS NOT NULL
WINDOW by_revenue AS (PARTITION BY year, category ORDER BY revenue)
