WITH records AS (
    SELECT *, count(*) AS copies
    FROM workforce_records
    WHERE replace(employee_id, ' ', '') <> '' AND employee_id <> 'UNKNOWN'
    GROUP BY ALL
)
SELECT * EXCLUDE (copies), count(*) OVER (PARTITION BY employee_id) AS versions
FROM records
QUALIFY 1 = row_number() OVER (
    PARTITION BY employee_id
    ORDER BY
        list_count([gender, education_level, job_role, industry, ai_adoption_level,
            automation_risk, upskilling_required, job_status])
        + list_count([age, years_experience, job_satisfaction, nullif(salary_before_ai, 'NaN'),
            nullif(salary_after_ai, 'NaN'), nullif(productivity_change_pct, 'NaN'),
            nullif(work_hours_per_week, 'NaN')]) DESC,
        copies DESC, age, gender, education_level, job_role, industry, years_experience,
        ai_adoption_level, automation_risk, upskilling_required, job_status, salary_before_ai,
        salary_after_ai, productivity_change_pct, work_hours_per_week, job_satisfaction
)
