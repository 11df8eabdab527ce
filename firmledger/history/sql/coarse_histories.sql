WITH clean AS (FROM ${clean_periods}),
merged AS (
    (
        WITH pieces AS (SELECT tin, start_dt, end_dt, region AS held FROM clean)
        SELECT 'region' AS attribute, * FROM ${merged_pieces}
    )
    UNION ALL
    (
        WITH pieces AS (
            SELECT tin, start_dt, end_dt, string_split(activity_code_main, '.')[1] AS held
            FROM clean
        )
        SELECT 'main_okved_class', * FROM ${merged_pieces}
    )
)
SELECT
    tin, attribute, merged.start_dt, merged.end_dt, held AS attribute_value, count(*) AS periods
FROM merged
JOIN clean USING (tin)
WHERE clean.start_dt >= merged.start_dt AND clean.end_dt <= merged.end_dt
GROUP BY ALL
