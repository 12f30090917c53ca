SELECT file_id, file_name,
    CASE WHEN coalesce(trim(header_line, ' '), '') = '' THEN 'no_header'
        WHEN len(missing) > 0 THEN 'missing_columns'
        WHEN lines IS NULL THEN 'no_rows'
        ELSE 'ok' END AS verdict,
    coalesce(array_to_string(missing, ','), '') AS missing_columns,
    coalesce(lines, 0) AS data_lines
FROM landed_files
JOIN (${sources.missing_columns}) USING (file_id)
LEFT JOIN (
    SELECT file_id, count(*) AS lines FROM landed_lines WHERE trim(line_text, ' ') <> '' GROUP BY 1
) USING (file_id)
