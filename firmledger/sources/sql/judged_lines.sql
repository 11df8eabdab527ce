-- File lines with their values, their file's header and the reason to skip them, if any.
WITH split AS (
    SELECT
        *,
        if(line_no = 1 AND raw_line[1] = chr(65279), raw_line[2:], raw_line) || ';' AS terminated,
        regexp_full_match(terminated, '(("([^"]|"")*"|[^";][^;]*|);)*') AS is_sound,
        list_transform(
            regexp_extract_all(terminated, '("(?:[^"]|"")*"|[^";][^;]*|);', 1),
            lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        ) AS fields
    FROM file_lines
    JOIN ${source_columns} USING (source_name)
),
headers AS (
    SELECT file_id, source_name, fields AS names
    FROM split
    WHERE line_no = 1 AND is_sound AND list_bool_and(list_transform(
        declared, lambda wanted: len(list_filter(fields, lambda name: name = wanted)) = 1
    ))
)
SELECT
    file_id, line_no, source_name, raw_line, names,
    list_transform(fields, lambda field: if(lower(field) IN ('', 'null'), NULL, field)) AS cells,
    CASE
        WHEN names IS NULL THEN 'bad_header'
        WHEN NOT is_sound THEN 'bad_quoting'
        WHEN len(fields) <> len(names) THEN 'field_count'
    END AS reason
FROM split
LEFT JOIN headers USING (file_id, source_name)
