WITH earning AS (FROM ${org_year_profile} WHERE revenue > 0),
markets AS (
    SELECT year, main_okved_class, list(revenue ORDER BY revenue DESC) AS revenues
    FROM earning
    GROUP BY ALL
),
pairs AS (
    SELECT year, main_okved_class, fsum(abs(own.revenue - other.revenue)) / 2 AS differences
    FROM earning AS own
    JOIN earning AS other USING (year, main_okved_class)
    GROUP BY ALL
)
SELECT
    year,
    main_okved_class,
    len(revenues) AS organizations,
    list_sum(revenues) AS revenue_sum,
    list_dot_product(revenues, revenues) / revenue_sum ** 2 AS hhi,
    list_sum(revenues[:4]) / revenue_sum AS top4_share,
    differences / (organizations * revenue_sum) AS gini
FROM markets
JOIN pairs USING (year, main_okved_class)
