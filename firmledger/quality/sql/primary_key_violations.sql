SELECT
    source_name,
    tin,
    key_part,
    if(tin IS NULL OR key_part IS NULL, 'null_key', 'duplicate') AS problem,
    count(*) AS row_count,
    count(DISTINCT cells) AS distinct_rows
FROM (
    SELECT 'smb' AS source_name, tin, start_date AS key_part, [*COLUMNS(*)] AS cells FROM smb
    UNION ALL
    SELECT 'revexp', tin, year, [*COLUMNS(*)] FROM revexp
    UNION ALL
    SELECT 'empl', tin, year, [*COLUMNS(*)] FROM empl
)
GROUP BY source_name, tin, key_part
HAVING problem = 'null_key' OR row_count > 1
