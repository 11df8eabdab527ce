WITH standing AS (FROM ${standing_deliveries}),
earlier AS (WITH chosen AS (FROM standing WHERE days_back = 1) FROM ${chosen_delivery_mart}),
later AS (WITH chosen AS (FROM standing WHERE days_back = 0) FROM ${chosen_delivery_mart})
SELECT
    year, category, region, main_okved_class,
    coalesce(later.organizations_count, 0) AS organizations_count,
    later.revenue_sum,
    later.expenditure_sum,
    later.employees_count_sum,
    coalesce(earlier.organizations_count, 0) AS previous_organizations_count,
    earlier.revenue_sum AS previous_revenue_sum
FROM earlier
FULL JOIN later USING (year, category, region, main_okved_class)
