SELECT tin, org_name, start_date, end_date, start_dt, end_dt, overlap_count
FROM ${candidate_periods}
WHERE overlap_count > 0
