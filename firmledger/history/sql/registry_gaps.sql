WITH candidates AS (FROM ${candidate_periods}),
gaps AS (
    SELECT tin, own.end_dt AS gap_start, min(other.start_dt) AS gap_end
    FROM candidates AS own
    JOIN candidates AS other USING (tin, overlap_count)
    WHERE overlap_count = 0 AND other.start_dt >= own.end_dt
    GROUP BY ALL
),
rejected AS (
    SELECT DISTINCT tin, unnest(range(start_dt, end_dt, INTERVAL 1 MONTH)) AS month_start
    FROM candidates
    WHERE overlap_count > 0
)
SELECT
    tin, gap_start, gap_end,
    count(*)::INT AS gap_months,
    count(rejected.tin)::INT AS rejected_months
FROM (SELECT *, unnest(range(gap_start, gap_end, INTERVAL 1 MONTH)) AS month_start FROM gaps)
LEFT JOIN rejected USING (tin, month_start)
GROUP BY ALL
