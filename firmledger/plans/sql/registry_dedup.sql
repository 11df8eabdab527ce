SELECT * REPLACE (min(address_raw) AS address_raw), count(*) AS copies
FROM ${valid_smb}
GROUP BY ALL
