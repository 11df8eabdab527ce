SELECT
    year,
    main_okved_class,
    count(*) AS organizations,
    count(*) FILTER (revenue > previous.revenue) AS growing,
    fsum(revenue) AS revenue_sum,
    fsum(previous.revenue) AS previous_revenue_sum,
    revenue_sum / previous_revenue_sum AS growth_factor,
    median(revenue / previous.revenue) AS median_growth_factor
FROM ${year_pairs}
WHERE revenue > 0 AND previous.revenue > 0
GROUP BY year, main_okved_class
