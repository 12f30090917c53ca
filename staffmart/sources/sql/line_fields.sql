-- One row per field of each non-blank line, with the numbers that the field spells.
SELECT line_id, file_id, column_no, text,
    if(regexp_full_match(text, '[+-]?\d+'), TRY_CAST(text AS INTEGER), NULL) AS as_int,
    if(regexp_full_match(text, '[+-]?\d+'), TRY_CAST(text AS BIGINT), NULL) AS as_bigint,
    if(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN'),
        TRY_CAST(text AS DOUBLE), NULL) AS as_double
FROM (
    SELECT line_id, file_id, column_no, nullif(trim(field, '"'), '') AS text
    FROM landed_lines,
        unnest(regexp_extract_all(',' || line_text, ',("[^"]*"|[^,]*)', 1))
            WITH ORDINALITY AS fields(field, column_no)
    WHERE trim(line_text, ' ') <> ''
)
