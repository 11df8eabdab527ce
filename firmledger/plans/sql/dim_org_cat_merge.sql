WITH delivered AS (FROM smb_feed JOIN ${standing_deliveries} USING (delivery_id)),
earlier AS (WITH smb AS (FROM delivered WHERE days_back = 1) FROM ${dim_org_cat}),
later AS (WITH smb AS (FROM delivered WHERE days_back = 0) FROM ${dim_org_cat})
SELECT *, 'keep' AS merge_action FROM (FROM later INTERSECT FROM earlier)
UNION ALL
SELECT *, 'update' FROM (FROM later EXCEPT FROM earlier) SEMI JOIN earlier USING (org_cat_sk)
UNION ALL
SELECT *, 'insert' FROM later ANTI JOIN earlier USING (org_cat_sk)
UNION ALL
SELECT *, 'delete' FROM earlier ANTI JOIN later USING (org_cat_sk)
