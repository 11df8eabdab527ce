SELECT
    year,
    previous.category AS from_category,
    category AS to_category,
    count(*) AS organizations,
    count(*) / sum(count(*)) OVER (PARTITION BY year, from_category) AS share,
    sum(employees_count)::BIGINT AS employees_count_sum
FROM ${year_pairs}
GROUP BY year, from_category, to_category
