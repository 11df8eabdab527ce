-- The valid head-count rows, typed.
SELECT * EXCLUDE (ints, is_valid) REPLACE (ints[1] AS year, ints[2] AS employees_count)
FROM ${parsed_empl}
WHERE is_valid
