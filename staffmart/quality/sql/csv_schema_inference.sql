SELECT file_id, column_no, column_name,
    CASE count(text) WHEN 0 THEN 'string'
        WHEN count(as_int) THEN 'int'
        WHEN count(as_bigint) THEN 'bigint'
        WHEN count(as_double) THEN 'double'
        ELSE 'string' END AS data_type,
    true AS nullable
FROM (${sources.header_fields})
LEFT JOIN (${sources.line_fields}) USING (file_id, column_no)
GROUP BY file_id, column_no, column_name
