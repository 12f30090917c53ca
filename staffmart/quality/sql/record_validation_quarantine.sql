SELECT *,
    concat_ws(',',
        if(employee_id IS NULL OR trim(employee_id, ' ') = '', 'missing_id', NULL),
        if(job_status IN ('Unchanged', 'Modified', 'Replaced'), NULL, 'bad_status'),
        if(isfinite(salary_before_ai) AND isfinite(salary_after_ai) AND salary_before_ai > 0
            AND salary_after_ai >= 0, NULL, 'bad_salary'),
        if(age < 14 OR age > 100, 'bad_age', NULL),
        if(years_experience < 0 OR years_experience > age, 'bad_experience', NULL),
        if(isnan(work_hours_per_week) OR work_hours_per_week < 0 OR work_hours_per_week > 168,
            'bad_hours', NULL)
    ) AS reasons
FROM (SELECT DISTINCT * FROM workforce_records)
WHERE reasons <> ''
