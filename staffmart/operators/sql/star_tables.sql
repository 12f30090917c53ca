-- The four tables of a relation of distinct raw records, named records, as part of a WITH clause.
dim_employee AS (SELECT DISTINCT employee_id, age, gender, education_level FROM records),
dim_job AS (SELECT DISTINCT job_role, industry, years_experience FROM records),
dim_ai AS (SELECT DISTINCT ai_adoption_level, automation_risk, upskilling_required FROM records),
fact_table AS (${operators.facts})
