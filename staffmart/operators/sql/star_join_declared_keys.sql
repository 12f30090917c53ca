WITH records AS (SELECT DISTINCT * FROM workforce_records), ${operators.star_tables},
multiplied AS (
    SELECT job_status,
        greatest(1, (SELECT count(*) FROM dim_employee d WHERE d.employee_id = f.employee_id))
        * greatest(1, (SELECT count(*) FROM dim_job d WHERE d.job_role = f.job_role))
        * greatest(1, (
            SELECT count(*) FROM dim_ai d WHERE d.ai_adoption_level = f.ai_adoption_level
        )) AS copies
    FROM fact_table f
)
SELECT job_status, count(*) AS fact_rows, CAST(sum(copies) AS BIGINT) AS joined_rows,
    max(copies) AS max_copies
FROM multiplied
GROUP BY ALL
