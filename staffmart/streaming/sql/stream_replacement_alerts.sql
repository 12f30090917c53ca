SELECT change_id, employee_id, job_role,
    lag(change_id) OVER in_order AS previous_change_id,
    lag(job_status) OVER in_order AS previous_status
FROM (SELECT DISTINCT * FROM workforce_changes)
WHERE employee_id IS NOT NULL AND job_status IS NOT NULL AND change_type <> 'delete'
WINDOW in_order AS (PARTITION BY employee_id ORDER BY changed_at, change_id)
QUALIFY job_status = 'Replaced' AND previous_status <> 'Replaced'
