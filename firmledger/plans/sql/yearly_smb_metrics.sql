SELECT
    year, category, region, main_okved_class,
    count(tin) AS organizations_count,
    fsum(revenue) AS revenue_sum,
    fsum(expenditure) AS expenditure_sum,
    sum(employees_count)::BIGINT AS employees_count_sum
FROM ${profile_by_tin}
GROUP BY ALL
