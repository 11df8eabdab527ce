SELECT typed.* EXCLUDE (delivery_id), input_data_date
FROM (WITH empl AS (FROM empl_feed) FROM ${valid_empl}) AS typed
JOIN ${delivery_verdicts} USING (delivery_id)
WHERE source_name = 'empl' AND verdict = 'current'
