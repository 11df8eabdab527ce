SELECT
    tin,
    year,
    if(headcount.tin IS NULL, 'finance', if(finance.tin IS NULL, 'headcount', 'both')) AS sides,
    revenue,
    expenditure,
    employees_count,
    if(employees_count > 0, revenue / employees_count, NULL) AS revenue_per_employee
FROM ${agreed_finance} AS finance
FULL JOIN ${agreed_headcount} AS headcount USING (tin, year)
