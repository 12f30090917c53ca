-- One row per field of each delivered file's header.
SELECT file_id, trim(field, '"') AS column_name, CAST(column_no AS INTEGER) AS column_no
FROM landed_files,
    unnest(regexp_extract_all(',' || header_line, ',("[^"]*"|[^,]*)', 1))
        WITH ORDINALITY AS fields(field, column_no)
WHERE trim(header_line, ' ') <> ''
