WITH RECURSIVE
entries AS (SELECT DISTINCT tin, reg_number, org_name, address_raw FROM ${valid_smb}),
links AS (
    SELECT own.tin, other.tin AS other FROM entries AS own JOIN entries AS other USING (reg_number)
    UNION
    SELECT own.tin, other.tin
    FROM entries AS own
    JOIN entries AS other USING (org_name, address_raw)
),
reached (tin, other) AS (
    FROM links
    UNION
    SELECT reached.tin, links.other FROM reached JOIN links ON links.tin = reached.other
)
SELECT tin, min(other) AS cluster_tin, count(*) AS cluster_size FROM reached GROUP BY tin
