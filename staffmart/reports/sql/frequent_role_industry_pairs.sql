SELECT job_role, industry, count(*) AS estimated_rows
FROM workforce_records
GROUP BY job_role, industry
HAVING count(*) * 500 >= (SELECT count(*) FROM workforce_records)
