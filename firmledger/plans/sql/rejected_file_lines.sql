SELECT file_id, line_no, source_name, reason, raw_line
FROM ${judged_lines}
WHERE reason IS NOT NULL
