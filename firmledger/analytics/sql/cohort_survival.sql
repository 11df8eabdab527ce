WITH months AS (FROM ${covered_months}),
births AS (
    SELECT tin, min(start_dt) AS birth, arg_min(category, start_dt) AS category
    FROM months
    GROUP BY tin
),
birthdays AS (
    SELECT
        *,
        unnest(generate_series(
            birth + INTERVAL 1 YEAR, (SELECT max(start_dt) FROM months), INTERVAL 1 YEAR
        ))::DATE AS month_start
    FROM births
)
SELECT
    year(birth)::INT AS cohort_year,
    birthdays.category,
    (year(month_start) - year(birth))::INT AS age,
    count(*) AS observed,
    count(months.tin) AS surviving,
    count(months.tin) / count(*) AS survival_rate
FROM birthdays
LEFT JOIN months USING (tin, month_start)
GROUP BY ALL
