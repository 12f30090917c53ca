SELECT
    dense_rank() OVER (ORDER BY employee_id NULLS FIRST, age NULLS FIRST, gender NULLS FIRST,
        education_level NULLS FIRST) AS employee_key,
    dense_rank() OVER (ORDER BY job_role NULLS FIRST, industry NULLS FIRST,
        years_experience NULLS FIRST) AS job_key,
    dense_rank() OVER (ORDER BY ai_adoption_level NULLS FIRST, automation_risk NULLS FIRST,
        upskilling_required NULLS FIRST) AS ai_key,
    employee_id, age, gender, education_level, job_role, industry, years_experience,
    ai_adoption_level, automation_risk, upskilling_required, job_status
FROM (SELECT DISTINCT * FROM workforce_records)
