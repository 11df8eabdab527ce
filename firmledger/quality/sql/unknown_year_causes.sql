SELECT
    ${org_key} AS org_sk,
    year,
    attribute,
    if(due_months = 0, 'outside', if(covered_months < due_months, 'gap', 'change')) AS cause,
    covered_months::INT AS covered_months,
    distinct_values::INT AS distinct_values
FROM (
    SELECT
        *,
        unnest(['category', 'region', 'main_okved_class']) AS attribute,
        unnest([len(categories), len(regions), len(classes)]) AS distinct_values
    FROM ${year_coverage}
)
WHERE NOT (covered_months = due_months AND distinct_values = 1)
