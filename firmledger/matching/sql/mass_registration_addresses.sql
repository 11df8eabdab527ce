SELECT address_raw, count(*) AS organizations
FROM (SELECT DISTINCT address_raw, tin FROM ${valid_smb})
GROUP BY address_raw
QUALIFY count(*) >= greatest(4, sum(count(*)) OVER () / 5000)
