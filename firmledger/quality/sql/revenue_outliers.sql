WITH earning AS (FROM ${agreed_finance} WHERE revenue > 0),
typical AS (
    SELECT tin, median(revenue) AS median_revenue, count(*)::INT AS year_count
    FROM earning
    GROUP BY tin
)
SELECT
    tin, year, revenue, median_revenue, year_count,
    if(revenue > median_revenue, 'high', 'low') AS direction
FROM earning
JOIN typical USING (tin)
WHERE year_count >= 3 AND (revenue > 50 * median_revenue OR 50 * revenue < median_revenue)
