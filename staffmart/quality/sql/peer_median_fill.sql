WITH records AS (
    SELECT *, if(isfinite(productivity_change_pct), productivity_change_pct, NULL) AS known
    FROM (SELECT DISTINCT * FROM workforce_records)
),
filled AS (
    SELECT *,
        CASE
            WHEN count(known) OVER same_job >= 5
                THEN (median(known) OVER same_job, 'role_industry', count(known) OVER same_job)
            WHEN count(known) OVER same_industry >= 5
                THEN (median(known) OVER same_industry, 'industry', count(known) OVER same_industry)
            ELSE (median(known) OVER (), 'all', count(known) OVER ())
        END AS fill
    FROM records
    WINDOW same_job AS (PARTITION BY job_role, industry), same_industry AS (PARTITION BY industry)
)
SELECT employee_id, job_role, industry,
    fill[1] AS filled_value, fill[2] AS basis, fill[3] AS known_values
FROM filled
WHERE productivity_change_pct IS NULL OR isnan(productivity_change_pct)
