-- Each profile row with the same organization's row of the year before.
WITH profile AS (FROM ${org_year_profile})
SELECT later.*, earlier AS previous
FROM profile AS later
JOIN profile AS earlier ON earlier.org_sk = later.org_sk AND earlier.year = later.year - 1
