WITH salaries AS (
    SELECT employee_id, job_role, salary_after_ai
    FROM (SELECT DISTINCT * FROM workforce_records)
    WHERE isfinite(salary_after_ai)
),
quartiles AS (
    SELECT job_role,
        list_sort(list(salary_after_ai))[(count(*) + 3) // 4] AS q1,
        list_sort(list(salary_after_ai))[(3 * count(*) + 3) // 4] AS q3
    FROM salaries
    GROUP BY job_role
    HAVING count(*) >= 20
)
SELECT *,
    CASE WHEN salary_after_ai < q1 - 3 * (q3 - q1) THEN 'low'
        WHEN salary_after_ai > q3 + 3 * (q3 - q1) THEN 'high' END AS side
FROM salaries
JOIN quartiles USING (job_role)
WHERE side IS NOT NULL
