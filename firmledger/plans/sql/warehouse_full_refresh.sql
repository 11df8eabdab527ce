WITH keys AS (
    SELECT 'ods_smb' AS table_name, NULL::VARCHAR AS row_key FROM ${ods_smb}
    UNION ALL SELECT 'ods_revexp', NULL FROM ${ods_revexp}
    UNION ALL SELECT 'ods_empl', NULL FROM ${ods_empl}
    UNION ALL SELECT 'dim_organizations', org_sk FROM ${dim_organizations}
    UNION ALL SELECT 'dim_regions', geo_sk FROM ${dim_regions}
    UNION ALL SELECT 'dim_org_base', org_base_sk FROM ${dim_org_base}
    UNION ALL SELECT 'dim_org_activity', org_activity_sk FROM ${dim_org_activity}
    UNION ALL SELECT 'dim_org_cat', org_cat_sk FROM ${dim_org_cat}
    UNION ALL SELECT 'dim_org_geo', org_geo_sk FROM ${dim_org_geo}
    UNION ALL SELECT 'fct_org_finance', org_fin_sk FROM ${fct_org_finance}
    UNION ALL SELECT 'fct_org_employees', org_empl_sk FROM ${fct_org_employees}
    UNION ALL SELECT 'org_year_profile', org_sk || year FROM ${org_year_profile}
    UNION ALL
    SELECT 'yearly_smb_metrics', concat_ws('/', year, category, hex(region), main_okved_class)
    FROM ${yearly_smb_metrics}
),
layers (layer, table_names) AS (
    VALUES
        ('ods', ['ods_smb', 'ods_revexp', 'ods_empl']),
        ('dds', ['dim_organizations', 'dim_regions', 'fct_org_finance', 'fct_org_employees']),
        ('dds', ['dim_org_base', 'dim_org_activity', 'dim_org_cat', 'dim_org_geo']),
        ('cdm', ['org_year_profile']),
        ('dm', ['yearly_smb_metrics'])
)
SELECT
    listed.table_name,
    layer,
    count(keys.table_name) AS row_count,
    if(layer = 'ods', NULL, count(row_key) - count(DISTINCT row_key)) AS duplicate_keys
FROM (SELECT layer, unnest(table_names) AS table_name FROM layers) AS listed
LEFT JOIN keys USING (table_name)
GROUP BY listed.table_name, layer
