WITH seen AS (
    FROM (
        SELECT DISTINCT snapshot_date, employee_id, job_role, industry, ai_adoption_level,
            job_status
        FROM workforce_snapshots
        WHERE employee_id IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY snapshot_date, employee_id) = 1
),
runs AS (
    SELECT *, day_no - row_number() OVER (
        PARTITION BY employee_id, job_role, industry, ai_adoption_level, job_status ORDER BY day_no
    ) AS run
    FROM seen JOIN (${history.extract_dates}) USING (snapshot_date)
)
SELECT employee_id, min(snapshot_date) AS valid_from,
    last(next_date ORDER BY day_no) AS valid_to,
    CAST(row_number() OVER (PARTITION BY employee_id ORDER BY valid_from) AS INTEGER) AS version_no,
    job_role, industry, ai_adoption_level, job_status
FROM runs
GROUP BY employee_id, job_role, industry, ai_adoption_level, job_status, run
