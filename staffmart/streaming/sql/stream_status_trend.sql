WITH records AS (SELECT DISTINCT * FROM workforce_snapshots)
SELECT snapshot_date, job_status, count(*) AS records,
    avg(salary_after_ai) FILTER (isfinite(salary_after_ai)) AS avg_salary_after,
    avg(productivity_change_pct) AS avg_productivity
FROM (${operators.enriched})
GROUP BY snapshot_date, job_status
