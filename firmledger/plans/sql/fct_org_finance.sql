SELECT ${uuid_from_digest} AS org_fin_sk, ${org_key} AS org_sk, year, revenue, expenditure
FROM (
    SELECT *, sha1(unhex(repeat('5', 32)) || encode(tin || year)) AS digest FROM ${agreed_finance}
)
