-- The valid finance rows, typed.
SELECT * EXCLUDE (ints, doubles, is_valid)
    REPLACE (ints[1] AS year, doubles[1] AS revenue, doubles[2] AS expenditure)
FROM ${parsed_revexp}
WHERE is_valid
