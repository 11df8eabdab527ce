-- Finance rows with their typed values, null where malformed, and whether they are valid.
SELECT *, tin IS NOT NULL AND list_count(ints) = 1 AND list_count(doubles) = 2 AS is_valid
FROM (
    SELECT
        *,
        list_transform([year], lambda spelling: ${int_value}) AS ints,
        list_transform([revenue, expenditure], lambda spelling: ${double_value}) AS doubles
    FROM revexp
)
