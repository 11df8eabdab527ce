-- Register rows with their typed values, null where malformed, and whether they are valid.
SELECT
    *,
    list_count([tin, org_name, activity_code_main, region, address_raw]) = 5
        AND list_count(ints) = 1
        AND list_count(dates) = 2
        AND list_count(doubles) = list_count([lat, lon]) AS is_valid
FROM (
    SELECT
        *,
        list_transform([category], lambda spelling: ${int_value}) AS ints,
        list_transform([lat, lon], lambda spelling: ${double_value}) AS doubles,
        list_transform([start_date, end_date], lambda spelling: ${date_value}) AS dates
    FROM smb
)
