-- Each profile year with its months between the organization's first and last covered month,
-- those of them that are covered, and the values held in these.
WITH months AS (FROM ${covered_months}),
fact_years AS (SELECT year FROM ${agreed_finance} UNION SELECT year FROM ${agreed_headcount}),
lifetimes AS (
    SELECT
        tin,
        max(month_start) AS last_month,
        unnest(generate_series(
            min(month_start), max(month_start) + INTERVAL 1 MONTH, INTERVAL 1 MONTH
        ))::DATE AS month_start
    FROM months
    GROUP BY tin
)
SELECT
    tin,
    year(month_start)::INT AS year,
    count(*) FILTER (month_start <= last_month) AS due_months,
    count(category) AS covered_months,
    list_distinct(list(category)) AS categories,
    list_distinct(list(region)) AS regions,
    list_distinct(list(main_okved_class)) AS classes
FROM lifetimes
LEFT JOIN months USING (tin, month_start)
WHERE year(month_start)
    BETWEEN (SELECT min(year) FROM fact_years) AND (SELECT max(year) FROM fact_years)
GROUP BY ALL
