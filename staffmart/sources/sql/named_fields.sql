-- The fields of the lines of loadable files, under the lower-case names their headers give them.
SELECT fields.*, lower(column_name) AS name
FROM (${sources.line_fields}) AS fields
LEFT JOIN (${sources.header_fields}) USING (file_id, column_no)
WHERE file_id IN (SELECT file_id FROM (${sources.missing_columns}) WHERE len(missing) = 0)
