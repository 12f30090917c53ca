SELECT DISTINCT job_role, industry, years_experience FROM workforce_records
