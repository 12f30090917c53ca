SELECT industry, job_status, count(*) AS records,
    quantile_cont(percent, 0.1) AS p10,
    quantile_cont(percent, 0.5) AS p50,
    quantile_cont(percent, 0.9) AS p90
FROM (${reports.records_with_percent})
WHERE percent IS NOT NULL
GROUP BY industry, job_status
