SELECT
    year,
    region,
    count(*) AS organizations,
    sum(previous.employees_count)::BIGINT AS previous_employees,
    sum(employees_count)::BIGINT AS employees,
    sum(greatest(employees_count::BIGINT - previous.employees_count, 0))::BIGINT AS jobs_created,
    sum(greatest(previous.employees_count::BIGINT - employees_count, 0))::BIGINT AS jobs_lost
FROM ${year_pairs}
WHERE employees_count IS NOT NULL AND previous.employees_count IS NOT NULL
GROUP BY year, region
