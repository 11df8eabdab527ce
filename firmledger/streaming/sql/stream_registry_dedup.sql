WITH smb AS (FROM smb_feed)
SELECT DISTINCT * EXCLUDE (delivery_id, address_raw) FROM ${valid_smb}
