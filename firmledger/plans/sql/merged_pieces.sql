-- The table "pieces" (tin, start_dt, end_dt, held), merged where pieces adjoin and hold the same:
-- each piece that continues none is matched with the nearest that none continues.
WITH openers AS (
    FROM pieces AS own
    ANTI JOIN pieces AS other
        ON other.tin = own.tin AND other.end_dt = own.start_dt AND other.held = own.held
),
closers AS (
    FROM pieces AS own
    ANTI JOIN pieces AS other
        ON other.tin = own.tin AND other.start_dt = own.end_dt AND other.held = own.held
)
SELECT openers.* REPLACE (closers.end_dt AS end_dt)
FROM openers
ASOF JOIN closers ON closers.tin = openers.tin AND openers.start_dt <= closers.start_dt
