SELECT
    source_name,
    row_tin AS tin,
    column_name,
    if(is_malformed, 'malformed', 'missing') AS reason,
    spelling AS raw_value
FROM ${judged_values}
WHERE is_malformed OR (is_required AND spelling IS NULL)
