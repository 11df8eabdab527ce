SELECT ${uuid_from_digest} AS org_empl_sk, ${org_key} AS org_sk, year, employees_count
FROM (
    SELECT *, sha1(unhex(repeat('6', 32)) || encode(tin || year)) AS digest FROM ${agreed_headcount}
)
