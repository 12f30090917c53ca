SELECT industry, count(*) AS records,
    count(*) - count(nullif(productivity_change_pct, 'NaN')) AS productivity_missing,
    avg(nullif(productivity_change_pct, 'NaN')) AS productivity_reported,
    avg(coalesce(nullif(productivity_change_pct, 'NaN'), 0)) AS productivity_filled,
    count(*) - count(job_satisfaction) AS satisfaction_missing,
    avg(job_satisfaction) AS satisfaction_reported,
    avg(coalesce(job_satisfaction, 0)) AS satisfaction_filled
FROM (SELECT DISTINCT * FROM workforce_records)
GROUP BY industry
