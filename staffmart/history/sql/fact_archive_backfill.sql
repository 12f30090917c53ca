WITH records AS (SELECT DISTINCT * FROM workforce_snapshots)
SELECT snapshot_date, employee_id, job_role, ai_adoption_level, job_status, salary_before_ai,
    salary_after_ai, salary_change, salary_change_percent, productivity_change_pct,
    work_hours_per_week
FROM (${operators.enriched})
