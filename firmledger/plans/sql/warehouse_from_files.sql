WITH figures AS (FROM ${stage_yearly_figures}),
smb AS (SELECT * EXCLUDE (file_id, line_no) FROM ${stage_smb}),
revexp AS (SELECT tin, year, revenue, expenditure FROM figures WHERE source_name = 'revexp'),
empl AS (SELECT tin, year, employees_count FROM figures WHERE source_name = 'empl')
FROM ${yearly_smb_metrics}
