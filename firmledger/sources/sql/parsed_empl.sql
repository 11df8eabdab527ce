-- Head-count rows with their typed values, null where malformed, and whether they are valid.
SELECT
    *,
    list_count([tin, year]) = 2
        AND list_count(ints) = list_count([year, employees_count]) AS is_valid
FROM (
    SELECT *, list_transform([year, employees_count], lambda spelling: ${int_value}) AS ints
    FROM empl
)
