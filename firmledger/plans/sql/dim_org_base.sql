WITH pieces AS (
    SELECT
        *,
        ${org_key} AS org_sk,
        [reg_number, org_name, org_short_name] AS names,
        if(list_count(names) = 3, names, NULL) AS held
    FROM ${clean_periods}
),
hashed AS (
    SELECT *, sha1(unhex(repeat('1', 32)) || encode(org_sk || start_dt)) AS digest
    FROM ${merged_pieces}
)
SELECT
    ${uuid_from_digest} AS org_base_sk,
    org_sk, reg_number, org_name, org_short_name, start_dt, end_dt
FROM hashed
