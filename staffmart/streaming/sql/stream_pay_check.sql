WITH benchmarks AS (
    SELECT job_role, list_sort(list(salary_after_ai))[(count(*) + 1) // 2] AS usual_salary
    FROM (SELECT DISTINCT * FROM workforce_records)
    WHERE isfinite(salary_after_ai) AND salary_after_ai > 0
    GROUP BY job_role
)
SELECT change_id, employee_id, job_role, salary_after_ai, usual_salary,
    CASE WHEN usual_salary IS NULL THEN 'no_benchmark'
        WHEN salary_after_ai < usual_salary / 2 THEN 'low'
        WHEN salary_after_ai > usual_salary * 2 THEN 'high' END AS finding
FROM (SELECT DISTINCT * FROM workforce_changes)
LEFT JOIN benchmarks USING (job_role)
WHERE change_type <> 'delete' AND isfinite(salary_after_ai) AND finding IS NOT NULL
