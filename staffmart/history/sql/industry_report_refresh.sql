SELECT industry, count(*) AS records,
    avg(salary_after_ai) FILTER (isfinite(salary_after_ai)) AS avg_salary_after,
    avg(if(isfinite(productivity_change_pct), productivity_change_pct, 0)) AS avg_productivity
FROM (${history.merged_records})
GROUP BY industry
