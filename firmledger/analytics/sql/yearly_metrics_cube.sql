SELECT
    grain,
    year,
    if(grain[1] = 'C', category, 0) AS category,
    if(grain[2] = 'R', region, 'ALL') AS region,
    if(grain[3] = 'A', main_okved_class, 'ALL') AS main_okved_class,
    count(*) AS organizations_count,
    fsum(revenue) AS revenue_sum,
    fsum(expenditure) AS expenditure_sum,
    sum(employees_count)::BIGINT AS employees_count_sum
FROM (
    SELECT *, unnest(['CRA', 'CR-', 'C-A', '-RA', 'C--', '-R-', '--A', '---']) AS grain
    FROM ${org_year_profile}
)
GROUP BY ALL
