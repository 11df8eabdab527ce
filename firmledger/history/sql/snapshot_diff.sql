WITH days AS (FROM ${standing_deliveries}),
delivered AS (SELECT DISTINCT * EXCLUDE (delivery_id) FROM ${register_snapshots}),
carried AS (
    SELECT delivered.* REPLACE (next_date AS input_data_date)
    FROM delivered
    JOIN days USING (input_data_date)
),
sides AS (
    SELECT input_data_date, tin, 'added' AS side FROM (FROM delivered EXCEPT FROM carried)
    UNION ALL
    SELECT input_data_date, tin, 'removed' FROM (FROM carried EXCEPT FROM delivered)
    UNION ALL
    SELECT input_data_date, tin, 'kept' FROM (FROM carried INTERSECT FROM delivered)
)
SELECT
    input_data_date, tin, previous_date,
    if(bool_and(side = 'added'), 'new', if(bool_and(side = 'removed'), 'gone', 'changed'))
        AS change_type,
    count(*) FILTER (side = 'added') AS rows_added,
    count(*) FILTER (side = 'removed') AS rows_removed
FROM sides
JOIN days USING (input_data_date)
WHERE previous_date IS NOT NULL
GROUP BY ALL
HAVING bool_or(side <> 'kept')
