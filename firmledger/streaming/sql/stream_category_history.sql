WITH pieces AS (SELECT *, category AS held FROM ${clean_periods})
SELECT tin, category, start_dt, end_dt FROM ${merged_pieces}
