WITH coded AS (
    SELECT year, revenue, expenditure, string_split(activity_code_main, '.') AS segments
    FROM ${agreed_finance}
    JOIN (
        SELECT *, year(month_start) AS year FROM ${covered_months} WHERE month(month_start) = 12
    ) USING (tin, year)
)
SELECT
    year::INT AS year,
    array_to_string(segments[:depth], '.') AS code_prefix,
    depth::INT AS depth,
    count(*) AS organizations,
    count(*) FILTER (depth = len(segments)) AS own_organizations,
    fsum(revenue) AS revenue_sum,
    fsum(expenditure) AS expenditure_sum
FROM (SELECT *, generate_subscripts(segments, 1) AS depth FROM coded)
GROUP BY ALL
