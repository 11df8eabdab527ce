-- Whether each row of the three feeds is valid.
WITH smb AS (FROM smb_feed), revexp AS (FROM revexp_feed), empl AS (FROM empl_feed)
SELECT 'smb' AS source_name, delivery_id, is_valid FROM ${parsed_smb}
UNION ALL
SELECT 'revexp', delivery_id, is_valid FROM ${parsed_revexp}
UNION ALL
SELECT 'empl', delivery_id, is_valid FROM ${parsed_empl}
