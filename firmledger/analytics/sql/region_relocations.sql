WITH clean AS (FROM ${clean_periods}),
routes AS (
    SELECT
        year(later.start_dt)::INT AS year,
        earlier.region AS from_region,
        later.region AS to_region,
        count(*) AS moves,
        count(DISTINCT later.tin) AS organizations
    FROM clean AS later
    ASOF JOIN clean AS earlier ON earlier.tin = later.tin AND later.start_dt > earlier.start_dt
    WHERE earlier.region <> later.region
    GROUP BY ALL
)
SELECT routes.*, routes.moves - coalesce(back.moves, 0) AS net_moves
FROM routes
LEFT JOIN routes AS back
    ON back.year = routes.year
    AND back.from_region = routes.to_region
    AND back.to_region = routes.from_region
