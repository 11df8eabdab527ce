WITH pieces AS (SELECT *, ${org_key} AS org_sk, ${location_key} AS held FROM ${clean_periods}),
hashed AS (
    SELECT *, sha1(unhex(repeat('4', 32)) || encode(org_sk || start_dt)) AS digest
    FROM ${merged_pieces}
)
SELECT ${uuid_from_digest} AS org_geo_sk, org_sk, held AS geo_sk, start_dt, end_dt
FROM hashed
