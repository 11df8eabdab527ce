-- The valid register rows of each day's standing delivery.
WITH smb AS (FROM smb_feed)
SELECT delivery_id, input_data_date, typed.* EXCLUDE (delivery_id)
FROM ${valid_smb} AS typed
JOIN ${standing_deliveries} USING (delivery_id)
