WITH trigrams AS (
    SELECT DISTINCT region, name, name[place:place + 2] AS trigram
    FROM (
        SELECT region, org_short_name AS name, unnest(range(1, length(name) - 1)) AS place
        FROM ${valid_smb}
    )
),
sized AS (SELECT *, count(*) OVER (PARTITION BY region, name) AS size FROM trigrams)
SELECT
    region,
    a.name AS name_a,
    b.name AS name_b,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized AS a
JOIN sized AS b USING (region, trigram)
WHERE a.name < b.name
GROUP BY region, a.name, b.name, a.size, b.size
HAVING similarity >= 0.7
