SELECT
    source_name,
    column_name,
    count(is_malformed) AS row_count,
    count(is_malformed) - count(spelling) AS null_count,
    count(*) FILTER (is_malformed) AS malformed_count,
    NOT list_contains(optional, column_name) AS required,
    malformed_count = 0 AND (null_count = 0 OR NOT required) AS passes
FROM (SELECT source_name, optional, unnest(declared) AS column_name FROM ${source_columns})
LEFT JOIN ${judged_values} USING (source_name, column_name)
GROUP BY source_name, column_name, optional
