FROM (
    SELECT
        org_sk,
        greatest(base.start_dt, activity.start_dt, cat.start_dt, geo.start_dt) AS start_dt,
        least(base.end_dt, activity.end_dt, cat.end_dt, geo.end_dt) AS end_dt,
        org_base_sk, org_activity_sk, org_cat_sk, org_geo_sk
    FROM ${dim_org_base} AS base
    JOIN ${dim_org_activity} AS activity USING (org_sk)
    JOIN ${dim_org_cat} AS cat USING (org_sk)
    JOIN ${dim_org_geo} AS geo USING (org_sk)
)
WHERE start_dt < end_dt
