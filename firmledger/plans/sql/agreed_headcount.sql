-- The organization years with exactly one version of their head-count.
FROM (SELECT DISTINCT tin, year, employees_count FROM ${valid_empl})
QUALIFY count(*) OVER (PARTITION BY tin, year) = 1
