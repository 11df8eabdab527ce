WITH facts AS (
    SELECT 'revexp' AS source_name, tin, year FROM ${agreed_finance}
    UNION ALL
    SELECT 'empl', tin, year FROM ${agreed_headcount}
)
SELECT
    source_name, tin, year,
    CASE
        WHEN tin NOT IN (SELECT tin FROM ${valid_smb}) THEN 'not_in_register'
        WHEN first_start IS NULL THEN 'no_clean_period'
        WHEN year < year(first_start) THEN 'before_first_period'
        ELSE 'after_last_period'
    END AS reason
FROM (FROM facts ANTI JOIN ${profile_by_tin} USING (tin, year))
LEFT JOIN (SELECT tin, min(start_dt) AS first_start FROM ${clean_periods} GROUP BY tin) USING (tin)
