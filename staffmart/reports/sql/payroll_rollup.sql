SELECT CASE grouping(industry, job_role) WHEN 0 THEN 'role' WHEN 1 THEN 'industry' ELSE 'total' END
        AS grain,
    industry, job_role, count(*) AS records,
    sum(salary_before_ai) AS payroll_before,
    sum(salary_after_ai) AS payroll_after,
    payroll_after / nullif(payroll_before, 0) AS payroll_ratio
FROM (SELECT DISTINCT * FROM workforce_records)
WHERE isfinite(salary_before_ai) AND isfinite(salary_after_ai)
GROUP BY ROLLUP (industry, job_role)
