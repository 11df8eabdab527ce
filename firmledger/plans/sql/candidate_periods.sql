-- The distinct register entries in whole months, each with the number of others that it meets.
WITH entries AS (
    SELECT DISTINCT
        * EXCLUDE (address_raw),
        make_date(year(start_date), month(start_date), 1) AS start_dt,
        last_day(end_date) + 1 AS end_dt
    FROM ${valid_smb}
    WHERE last_day(end_date) >= start_date
),
spans AS (SELECT tin, start_dt, end_dt, count(*) AS entries FROM entries GROUP BY ALL),
meetings AS (
    SELECT own.tin, own.start_dt, own.end_dt, sum(other.entries)::BIGINT - 1 AS overlap_count
    FROM spans AS own
    JOIN spans AS other USING (tin)
    WHERE greatest(own.start_dt, other.start_dt) < least(own.end_dt, other.end_dt)
    GROUP BY ALL
)
FROM entries JOIN meetings USING (tin, start_dt, end_dt)
