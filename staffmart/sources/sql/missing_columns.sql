-- For each delivered file, the list of record columns that its header lacks.
SELECT file_id,
    list_filter(
        ['employee_id', 'age', 'gender', 'education_level', 'job_role', 'industry',
         'years_experience', 'ai_adoption_level', 'automation_risk', 'upskilling_required',
         'job_status', 'salary_before_ai', 'salary_after_ai', 'productivity_change_pct',
         'work_hours_per_week', 'job_satisfaction'],
        lambda name: NOT list_contains(coalesce(names, []), replace(name, '_pct', '_%'))
    ) AS missing
FROM landed_files
LEFT JOIN (
    SELECT file_id, list(lower(column_name)) AS names FROM (${sources.header_fields}) GROUP BY ALL
) USING (file_id)
