WITH cells AS (
    FROM (SELECT * REPLACE (category::VARCHAR AS category) FROM ${clean_periods})
    UNPIVOT INCLUDE NULLS (
        cell FOR attribute
        IN (reg_number, org_name, category, activity_code_main, region, settlement)
    )
)
SELECT
    later.tin,
    later.start_dt AS change_dt,
    later.attribute,
    earlier.cell AS old_value,
    later.cell AS new_value,
    earlier.end_dt < later.start_dt AS after_gap
FROM cells AS later
ASOF JOIN cells AS earlier
    ON earlier.tin = later.tin
    AND earlier.attribute = later.attribute
    AND later.start_dt > earlier.start_dt
WHERE earlier.cell IS DISTINCT FROM later.cell
