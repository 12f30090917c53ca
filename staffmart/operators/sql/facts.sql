-- The facts of a relation of distinct raw records, named records.
SELECT employee_id, job_role, ai_adoption_level, job_status, salary_before_ai, salary_after_ai,
    salary_change, salary_change_percent, productivity_change_pct, work_hours_per_week
FROM (${operators.enriched})
