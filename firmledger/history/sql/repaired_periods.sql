WITH claims AS (
    SELECT
        tin, start_date, end_date, category, region, activity_code_main,
        unnest(generate_series(
            date_trunc('month', start_date), date_trunc('month', end_date), INTERVAL 1 MONTH
        ))::DATE AS start_dt
    FROM ${valid_smb}
),
pieces AS (
    SELECT *, last_day(start_dt) + 1 AS end_dt, (category, region, activity_code_main) AS held
    FROM claims
    QUALIFY row_number() OVER (
        PARTITION BY tin, start_dt
        ORDER BY start_date DESC, end_date DESC, category, region, activity_code_main
    ) = 1
)
SELECT tin, start_dt, end_dt, category, region, activity_code_main FROM ${merged_pieces}
