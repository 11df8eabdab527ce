WITH pieces AS (SELECT *, ${org_key} AS org_sk, activity_code_main AS held FROM ${clean_periods}),
hashed AS (
    SELECT *, sha1(unhex(repeat('2', 32)) || encode(org_sk || start_dt)) AS digest
    FROM ${merged_pieces}
)
SELECT ${uuid_from_digest} AS org_activity_sk, org_sk, activity_code_main, start_dt, end_dt
FROM hashed
