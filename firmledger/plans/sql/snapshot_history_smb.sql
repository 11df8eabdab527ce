SELECT typed.* EXCLUDE (delivery_id), input_data_date
FROM (WITH smb AS (FROM smb_feed) FROM ${valid_smb}) AS typed
JOIN ${delivery_verdicts} USING (delivery_id)
WHERE source_name = 'smb' AND verdict = 'current'
