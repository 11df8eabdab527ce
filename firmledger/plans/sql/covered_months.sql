-- One row per month that a clean period covers.
SELECT
    tin, start_dt, category, region, activity_code_main,
    string_split(activity_code_main, '.')[1] AS main_okved_class,
    unnest(range(start_dt, end_dt, INTERVAL 1 MONTH))::DATE AS month_start
FROM ${clean_periods}
