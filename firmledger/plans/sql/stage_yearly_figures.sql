SELECT
    file_id,
    line_no,
    source_name,
    cells[list_position(names, 'tin')] AS tin,
    cells[list_position(names, 'year')] AS year,
    if(source_name = 'revexp', cells[list_position(names, 'revenue')], NULL) AS revenue,
    if(source_name = 'revexp', cells[list_position(names, 'expenditure')], NULL) AS expenditure,
    if(source_name = 'empl', cells[list_position(names, 'employees_count')], NULL)
        AS employees_count
FROM ${judged_lines}
WHERE source_name <> 'smb' AND line_no <> 1 AND reason IS NULL
