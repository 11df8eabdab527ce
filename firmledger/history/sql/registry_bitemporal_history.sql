WITH versions AS (
    SELECT DISTINCT
        tin, category, org_name, activity_code_main, region, start_date, end_date, input_data_date
    FROM ${register_snapshots}
),
runs AS (
    SELECT
        *,
        days_back + row_number() OVER (
            PARTITION BY tin, category, org_name, activity_code_main, region, start_date, end_date
            ORDER BY input_data_date
        ) AS run
    FROM versions
    JOIN ${standing_deliveries} USING (input_data_date)
)
SELECT
    tin, category, org_name, activity_code_main, region, start_date, end_date,
    min(input_data_date) AS known_from,
    last(next_date ORDER BY input_data_date) AS known_to
FROM runs
GROUP BY tin, category, org_name, activity_code_main, region, start_date, end_date, run
