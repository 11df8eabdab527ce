-- The valid register rows, typed.
SELECT * EXCLUDE (ints, doubles, dates, is_valid) REPLACE (
    ints[1] AS category,
    doubles[1] AS lat,
    doubles[2] AS lon,
    dates[1] AS start_date,
    dates[2] AS end_date
)
FROM ${parsed_smb}
WHERE is_valid
