-- The rows of the four tables that fit the warehouse's text lengths, as part of a WITH clause.
${operators.star_tables},
fitting_dim_employee AS (
    FROM dim_employee
    WHERE (length(employee_id) > 50 OR length(gender) > 20 OR length(education_level) > 50)
        IS NOT TRUE
),
fitting_dim_job AS (
    FROM dim_job WHERE (length(job_role) > 100 OR length(industry) > 100) IS NOT TRUE
),
fitting_dim_ai AS (
    FROM dim_ai
    WHERE (length(ai_adoption_level) > 50 OR length(automation_risk) > 50
        OR length(upskilling_required) > 10) IS NOT TRUE
),
fitting_fact_table AS (
    SELECT * RENAME (productivity_change_pct AS productivity_change)
    FROM fact_table
    WHERE (length(employee_id) > 50 OR length(job_role) > 100 OR length(ai_adoption_level) > 50
        OR length(job_status) > 50) IS NOT TRUE
)
