WITH everything AS (FROM smb UNION ALL BY NAME FROM smb_feed),
places AS (
    WITH smb AS (FROM everything)
    SELECT region, area, settlement, settlement_type, oktmo, lat, lon, count(*) AS row_count
    FROM ${valid_smb}
    GROUP BY ALL
)
SELECT * EXCLUDE (row_count), count(*) OVER (PARTITION BY geo_sk) AS locations, row_count
FROM (SELECT ${location_key} AS geo_sk, * FROM places)
QUALIFY locations > 1
