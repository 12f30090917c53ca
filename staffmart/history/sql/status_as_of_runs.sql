SELECT run_date, job_status, count(*) AS employees
FROM (
    FROM (SELECT DISTINCT CAST(arrived_at AS DATE) AS run_date FROM workforce_changes)
    JOIN workforce_changes ON arrived_at < run_date + INTERVAL 6 HOURS
    WHERE employee_id IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY run_date, employee_id ORDER BY changed_at DESC, change_id DESC) = 1
)
WHERE change_type <> 'delete'
GROUP BY run_date, job_status
