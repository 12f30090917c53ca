WITH records AS (SELECT DISTINCT * FROM workforce_records), ${operators.star_tables},
limits(table_name, column_name, max_allowed) AS (VALUES
    ('dim_employee', 'employee_id', 50), ('dim_employee', 'gender', 20),
    ('dim_employee', 'education_level', 50),
    ('dim_job', 'job_role', 100), ('dim_job', 'industry', 100),
    ('dim_ai', 'ai_adoption_level', 50), ('dim_ai', 'automation_risk', 50),
    ('dim_ai', 'upskilling_required', 10),
    ('fact_table', 'employee_id', 50), ('fact_table', 'job_role', 100),
    ('fact_table', 'ai_adoption_level', 50), ('fact_table', 'job_status', 50)
),
texts AS (
    FROM (
        SELECT 'dim_employee' AS table_name, * FROM dim_employee
        UNION ALL BY NAME SELECT 'dim_job' AS table_name, * FROM dim_job
        UNION ALL BY NAME SELECT 'dim_ai' AS table_name, * FROM dim_ai
        UNION ALL BY NAME SELECT 'fact_table' AS table_name, * FROM fact_table
    )
    UNPIVOT (text FOR column_name IN (employee_id, gender, education_level, job_role, industry,
        ai_adoption_level, automation_risk, upskilling_required, job_status))
)
SELECT table_name, column_name, max_allowed, CAST(max(length(text)) AS INTEGER) AS longest,
    count(*) FILTER (length(text) > max_allowed) AS too_long_rows
FROM limits
LEFT JOIN texts USING (table_name, column_name)
GROUP BY table_name, column_name, max_allowed
