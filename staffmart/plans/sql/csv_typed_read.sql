SELECT file_id,
    max(text) FILTER (name = 'employee_id') AS employee_id,
    max(as_int) FILTER (name = 'age') AS age,
    max(text) FILTER (name = 'gender') AS gender,
    max(text) FILTER (name = 'education_level') AS education_level,
    max(text) FILTER (name = 'job_role') AS job_role,
    max(text) FILTER (name = 'industry') AS industry,
    max(as_int) FILTER (name = 'years_experience') AS years_experience,
    max(text) FILTER (name = 'ai_adoption_level') AS ai_adoption_level,
    max(text) FILTER (name = 'automation_risk') AS automation_risk,
    max(text) FILTER (name = 'upskilling_required') AS upskilling_required,
    max(text) FILTER (name = 'job_status') AS job_status,
    max(as_double) FILTER (name = 'salary_before_ai') AS salary_before_ai,
    max(as_double) FILTER (name = 'salary_after_ai') AS salary_after_ai,
    max(as_double) FILTER (name = 'productivity_change_%') AS productivity_change_pct,
    max(as_double) FILTER (name = 'work_hours_per_week') AS work_hours_per_week,
    max(as_int) FILTER (name = 'job_satisfaction') AS job_satisfaction
FROM (${sources.named_fields})
GROUP BY line_id, file_id
