-- Every value of the three extracts, and whether it is required and whether it is malformed.
WITH cells AS (
    SELECT 'smb' AS source_name, *
    FROM (SELECT tin AS row_tin, * FROM smb)
    UNPIVOT INCLUDE NULLS (
        spelling FOR column_name IN (COLUMNS(lambda name: name NOT IN ('row_tin', 'delivery_id')))
    )
    UNION ALL
    SELECT 'revexp', *
    FROM (SELECT tin AS row_tin, * FROM revexp)
    UNPIVOT INCLUDE NULLS (
        spelling FOR column_name IN (COLUMNS(lambda name: name NOT IN ('row_tin', 'delivery_id')))
    )
    UNION ALL
    SELECT 'empl', *
    FROM (SELECT tin AS row_tin, * FROM empl)
    UNPIVOT INCLUDE NULLS (
        spelling FOR column_name IN (COLUMNS(lambda name: name NOT IN ('row_tin', 'delivery_id')))
    )
)
SELECT
    cells.*,
    NOT list_contains(optional, column_name) AS is_required,
    spelling IS NOT NULL AND CASE
        WHEN column_name IN ('category', 'year', 'employees_count') THEN ${int_value} IS NULL
        WHEN column_name IN ('lat', 'lon', 'revenue', 'expenditure') THEN ${double_value} IS NULL
        WHEN column_name IN ('start_date', 'end_date') THEN ${date_value} IS NULL
        ELSE false
    END AS is_malformed
FROM cells
JOIN ${source_columns} USING (source_name)
