WITH pieces AS (SELECT *, ${org_key} AS org_sk, category AS held FROM ${clean_periods}),
hashed AS (
    SELECT *, sha1(unhex(repeat('3', 32)) || encode(org_sk || start_dt)) AS digest
    FROM ${merged_pieces}
)
SELECT ${uuid_from_digest} AS org_cat_sk, org_sk, category, start_dt, end_dt
FROM hashed
