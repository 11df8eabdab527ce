WITH last_word AS (
    SELECT DISTINCT tin, year, revenue, expenditure, input_data_date
    FROM ${finance_snapshots}
    QUALIFY input_data_date = max(input_data_date) OVER (PARTITION BY tin, year)
)
FROM last_word
QUALIFY count(*) OVER (PARTITION BY tin, year) = 1
