WITH RECURSIVE cells AS (
    SELECT floor(16 * lat)::INT AS cell_y, floor(16 * lon)::INT AS cell_x, count(*) AS organizations
    FROM ${clean_periods}
    WHERE DATE '2024-12-31' BETWEEN start_dt AND end_dt - 1 AND abs(lat) <= 90 AND abs(lon) <= 180
    GROUP BY ALL
    HAVING organizations >= 3
),
reached (cell_y, cell_x, y, x, found) AS (
    SELECT cell_y, cell_x, cell_y, cell_x, organizations FROM cells
    UNION
    SELECT reached.cell_y, reached.cell_x, cells.cell_y, cells.cell_x, cells.organizations
    FROM reached
    JOIN cells ON abs(cells.cell_y - y) <= 1 AND abs(cells.cell_x - x) <= 1
)
SELECT
    cell_y, cell_x, organizations,
    min([y, x])[1] AS cluster_y,
    min([y, x])[2] AS cluster_x,
    count(*) AS cluster_cells,
    sum(found)::BIGINT AS cluster_organizations
FROM cells
JOIN reached USING (cell_y, cell_x)
GROUP BY cell_y, cell_x, organizations
