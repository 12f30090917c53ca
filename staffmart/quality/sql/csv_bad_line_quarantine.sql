WITH lines AS (
    SELECT line_id, count(*) AS fields,
        bool_or(text IS NOT NULL AND CASE
            WHEN name IN ('age', 'years_experience', 'job_satisfaction') THEN as_int IS NULL
            WHEN name IN ('salary_before_ai', 'salary_after_ai', 'productivity_change_%',
                'work_hours_per_week') THEN as_double IS NULL
        END) AS has_bad_number
    FROM (${sources.named_fields})
    GROUP BY line_id
),
headers AS (SELECT file_id, count(*) AS width FROM (${sources.header_fields}) GROUP BY file_id)
SELECT line_id, file_id,
    CASE WHEN line_text = header_line THEN 'repeated_header'
        WHEN fields < width THEN 'too_few_fields'
        WHEN fields > width THEN 'too_many_fields'
        WHEN has_bad_number THEN 'bad_number' END AS reason,
    line_text
FROM landed_lines
JOIN lines USING (line_id)
JOIN landed_files USING (file_id)
JOIN headers USING (file_id)
WHERE reason IS NOT NULL
