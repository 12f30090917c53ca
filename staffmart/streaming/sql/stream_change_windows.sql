SELECT CAST(changed_at AS DATE) - CAST(days_back AS INTEGER) AS window_start, industry,
    count(*) AS change_count,
    count(*) FILTER (job_status = 'Replaced') AS replaced_count,
    count(*) FILTER (arrived_at > changed_at + INTERVAL 24 HOURS) AS late_count
FROM (SELECT DISTINCT * FROM workforce_changes), range(7) AS shifts(days_back)
WHERE change_type <> 'delete'
GROUP BY window_start, industry
