SELECT ${org_key} AS org_sk, tin
FROM (
    SELECT tin FROM ${valid_smb}
    UNION SELECT tin FROM ${valid_revexp}
    UNION SELECT tin FROM ${valid_empl}
)
