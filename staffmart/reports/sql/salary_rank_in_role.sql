SELECT employee_id, job_role, salary_after_ai,
    rank() OVER (PARTITION BY job_role ORDER BY salary_after_ai DESC) AS pay_rank,
    cume_dist() OVER (PARTITION BY job_role ORDER BY salary_after_ai) AS share_at_or_below,
    salary_after_ai / nullif(median(salary_after_ai) OVER (PARTITION BY job_role), 0)
        AS ratio_to_median
FROM (SELECT DISTINCT * FROM workforce_records)
WHERE job_role IS NOT NULL AND isfinite(salary_after_ai)
