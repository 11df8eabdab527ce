SELECT
    year,
    category,
    region,
    count(*) AS organizations,
    count(revenue) AS with_finance,
    count(employees_count) AS with_headcount,
    with_finance / organizations AS finance_share,
    with_headcount / organizations AS headcount_share
FROM ${org_year_profile}
GROUP BY year, category, region
