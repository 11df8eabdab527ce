WITH months AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY tin, year, category) AS category_months,
        count(*) OVER (PARTITION BY tin, year, region) AS region_months,
        count(*) OVER (PARTITION BY tin, year, main_okved_class) AS class_months
    FROM (SELECT *, year(month_start)::INT AS year FROM ${covered_months})
    SEMI JOIN ${year_coverage} USING (tin, year)
)
SELECT
    tin,
    year,
    count(*)::INT AS covered_months,
    last(category ORDER BY category_months, month_start) AS category,
    last(region ORDER BY region_months, month_start) AS region,
    last(main_okved_class ORDER BY class_months, month_start) AS main_okved_class
FROM months
GROUP BY tin, year
