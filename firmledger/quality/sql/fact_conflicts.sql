SELECT
    source_name, tin, year,
    count(DISTINCT figures) AS versions,
    count(*) AS row_count,
    min(figures[1]) AS lowest,
    max(figures[1]) AS highest
FROM (
    SELECT 'revexp' AS source_name, tin, year, [revenue, expenditure] AS figures
    FROM ${valid_revexp}
    UNION ALL
    SELECT 'empl', tin, year, [employees_count] FROM ${valid_empl}
)
GROUP BY ALL
HAVING versions > 1
