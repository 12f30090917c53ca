SELECT industry,
    CAST(row_number() OVER (PARTITION BY industry ORDER BY replaced DESC, records, job_role)
        AS INTEGER) AS place,
    job_role, records, replaced, replaced / records AS replaced_share
FROM (
    SELECT industry, job_role, count(*) AS records,
        count(*) FILTER (job_status = 'Replaced') AS replaced
    FROM (SELECT DISTINCT * FROM workforce_records)
    GROUP BY industry, job_role
)
WHERE job_role IS NOT NULL AND replaced > 0
QUALIFY place <= 5
