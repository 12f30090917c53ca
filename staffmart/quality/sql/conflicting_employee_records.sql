SELECT employee_id, CAST(sum(copies) AS BIGINT) AS raw_rows, count(*) AS versions,
    ${quality.differing_columns} AS differing_columns
FROM (SELECT *, count(*) AS copies FROM workforce_records GROUP BY ALL)
WHERE employee_id IS NOT NULL
GROUP BY employee_id
HAVING versions > 1
