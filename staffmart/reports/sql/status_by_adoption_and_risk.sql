SELECT ai_adoption_level, automation_risk, count(*) AS records,
    count(*) FILTER (job_status = 'Unchanged') AS unchanged,
    count(*) FILTER (job_status = 'Modified') AS modified,
    count(*) FILTER (job_status = 'Replaced') AS replaced,
    records - unchanged - modified - replaced AS other_status,
    replaced / records AS replaced_share
FROM (SELECT DISTINCT * FROM workforce_records)
GROUP BY ai_adoption_level, automation_risk
