SELECT
    tin, start_dt, end_dt, reg_number, category, org_name, org_short_name, activity_code_main,
    region, area, settlement, settlement_type, oktmo, lat, lon
FROM ${candidate_periods}
WHERE overlap_count = 0
