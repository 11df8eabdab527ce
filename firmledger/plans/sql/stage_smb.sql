SELECT
    file_id,
    line_no,
    cells[list_position(names, 'tin')] AS tin,
    cells[list_position(names, 'reg_number')] AS reg_number,
    cells[list_position(names, 'category')] AS category,
    cells[list_position(names, 'org_name')] AS org_name,
    cells[list_position(names, 'org_short_name')] AS org_short_name,
    cells[list_position(names, 'activity_code_main')] AS activity_code_main,
    cells[list_position(names, 'region')] AS region,
    cells[list_position(names, 'area')] AS area,
    cells[list_position(names, 'settlement')] AS settlement,
    cells[list_position(names, 'settlement_type')] AS settlement_type,
    cells[list_position(names, 'oktmo')] AS oktmo,
    cells[list_position(names, 'lat')] AS lat,
    cells[list_position(names, 'lon')] AS lon,
    cells[list_position(names, 'address_raw')] AS address_raw,
    cells[list_position(names, 'start_date')] AS start_date,
    cells[list_position(names, 'end_date')] AS end_date
FROM ${judged_lines}
WHERE source_name = 'smb' AND line_no <> 1 AND reason IS NULL
