SELECT
    year,
    region,
    row_number() OVER (PARTITION BY year, region ORDER BY revenue DESC, org_sk)::INT
        AS revenue_rank,
    org_sk, tin, category, main_okved_class, revenue, employees_count
FROM ${profile_by_tin}
WHERE revenue IS NOT NULL
QUALIFY revenue_rank <= 10
