WITH names(name) AS (
    SELECT unnest(['age', 'years_experience', 'salary_before_ai', 'salary_after_ai',
        'productivity_change_pct', 'work_hours_per_week', 'job_satisfaction',
        'salary_change_percent'])
),
measures AS (
    SELECT record_no, name, value
    FROM (
        SELECT *, percent AS salary_change_percent, row_number() OVER () AS record_no
        FROM (${reports.records_with_percent})
    )
    UNPIVOT (value FOR name IN (age, years_experience, salary_before_ai, salary_after_ai,
        productivity_change_pct, work_hours_per_week, job_satisfaction, salary_change_percent))
    WHERE isfinite(value)
),
points AS (
    SELECT a.name AS name_a, b.name AS name_b, a.value AS x, b.value AS y
    FROM measures a JOIN measures b ON a.record_no = b.record_no AND a.name < b.name
)
SELECT a.name AS measure_a, b.name AS measure_b, count(x) AS records,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM names a
JOIN names b ON a.name < b.name
LEFT JOIN points ON name_a = a.name AND name_b = b.name
GROUP BY a.name, b.name
