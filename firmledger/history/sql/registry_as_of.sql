WITH pieces AS (SELECT *, category AS held FROM ${clean_periods}),
latest AS (
    FROM ${agreed_finance}
    WHERE year < 2022
    QUALIFY year = max(year) OVER (PARTITION BY tin)
)
SELECT
    tin, own.org_name, own.category, own.activity_code_main, own.region, own.settlement,
    run.start_dt AS category_since,
    year AS finance_year, revenue, expenditure
FROM pieces AS own
JOIN ${merged_pieces} AS run USING (tin)
LEFT JOIN latest USING (tin)
WHERE DATE '2022-06-15' BETWEEN own.start_dt AND own.end_dt - 1
    AND DATE '2022-06-15' BETWEEN run.start_dt AND run.end_dt - 1
