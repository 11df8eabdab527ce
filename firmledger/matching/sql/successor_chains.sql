WITH RECURSIVE clean AS (FROM ${clean_periods}),
openings AS (FROM clean QUALIFY start_dt = min(start_dt) OVER (PARTITION BY tin)),
closings AS (FROM clean QUALIFY end_dt = max(end_dt) OVER (PARTITION BY tin)),
linked AS (
    SELECT openings.tin, openings.start_dt, min(closings.tin) AS predecessor_tin
    FROM openings
    LEFT JOIN closings
        ON closings.org_name = openings.org_name
        AND closings.region = openings.region
        AND closings.end_dt = openings.start_dt
    GROUP BY ALL
),
chains (tin, predecessor_tin, root_tin, generation, founded_dt) AS (
    SELECT tin, predecessor_tin, tin, 0, start_dt FROM linked WHERE predecessor_tin IS NULL
    UNION ALL
    SELECT linked.tin, linked.predecessor_tin, root_tin, generation + 1, founded_dt
    FROM linked
    JOIN chains ON chains.tin = linked.predecessor_tin
)
FROM chains
