SELECT typed.* EXCLUDE (delivery_id), input_data_date
FROM (WITH revexp AS (FROM revexp_feed) FROM ${valid_revexp}) AS typed
JOIN ${delivery_verdicts} USING (delivery_id)
WHERE source_name = 'revexp' AND verdict = 'current'
