-- The profile with the taxpayer number behind each key.
SELECT
    tin,
    ${org_key} AS org_sk,
    year,
    if(is_whole AND len(categories) = 1, categories[1], -1) AS category,
    if(is_whole AND len(regions) = 1, regions[1], 'UNKOWN') AS region,
    if(is_whole AND len(classes) = 1, classes[1], 'UNKOWN') AS main_okved_class,
    revenue,
    expenditure,
    employees_count
FROM (SELECT *, covered_months = due_months AS is_whole FROM ${year_coverage})
LEFT JOIN ${agreed_finance} USING (tin, year)
LEFT JOIN ${agreed_headcount} USING (tin, year)
