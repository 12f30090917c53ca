WITH statuses AS (
    FROM (SELECT DISTINCT snapshot_date, employee_id, job_status FROM workforce_snapshots)
    QUALIFY count(*) OVER (PARTITION BY snapshot_date, employee_id) = 1
)
SELECT earlier.job_status AS from_status, later.job_status AS to_status, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY earlier.job_status) AS probability
FROM (${history.extract_dates}) d
JOIN statuses earlier ON earlier.snapshot_date = d.snapshot_date
JOIN statuses later ON later.snapshot_date = d.next_date AND later.employee_id = earlier.employee_id
GROUP BY earlier.job_status, later.job_status
