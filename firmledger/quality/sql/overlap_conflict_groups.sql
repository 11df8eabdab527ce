WITH clashing AS (FROM ${candidate_periods} WHERE overlap_count > 0),
starts AS (
    SELECT
        own.tin, own.start_dt,
        count(*) AS depth,
        min(other.start_dt) = own.start_dt AS opens_group
    FROM (SELECT DISTINCT tin, start_dt FROM clashing) AS own
    JOIN clashing AS other
        ON other.tin = own.tin AND other.start_dt <= own.start_dt AND own.start_dt < other.end_dt
    GROUP BY own.tin, own.start_dt
)
SELECT
    members.tin,
    openers.start_dt,
    max(end_dt) AS end_dt,
    count(*) AS periods,
    max(members.depth) AS peak,
    count(DISTINCT (category, region, activity_code_main)) = 1 AS harmless
FROM (FROM clashing JOIN starts USING (tin, start_dt)) AS members
ASOF JOIN (FROM starts WHERE opens_group) AS openers
    ON openers.tin = members.tin AND members.start_dt >= openers.start_dt
GROUP BY members.tin, openers.start_dt
