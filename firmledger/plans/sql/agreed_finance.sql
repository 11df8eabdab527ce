-- The organization years with exactly one version of their finance figures.
FROM (SELECT DISTINCT tin, year, revenue, expenditure FROM ${valid_revexp})
QUALIFY count(*) OVER (PARTITION BY tin, year) = 1
