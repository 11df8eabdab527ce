SELECT ${location_key} AS geo_sk, *
FROM (SELECT DISTINCT region, area, settlement, settlement_type, oktmo, lat, lon FROM ${valid_smb})
