WITH facts AS (
    FROM (SELECT DISTINCT * FROM ${finance_snapshots})
    QUALIFY count(*) OVER (PARTITION BY tin, year, input_data_date) = 1
)
SELECT
    later.tin,
    later.year,
    later.input_data_date,
    earlier.input_data_date AS previous_date,
    earlier.revenue AS old_revenue,
    later.revenue,
    earlier.expenditure AS old_expenditure,
    later.expenditure
FROM facts AS later
ASOF JOIN facts AS earlier
    ON earlier.tin = later.tin
    AND earlier.year = later.year
    AND later.input_data_date > earlier.input_data_date
WHERE (earlier.revenue, earlier.expenditure) <> (later.revenue, later.expenditure)
