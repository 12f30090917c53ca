WITH followed AS (
    SELECT first(automation_risk ORDER BY snapshot_date, automation_risk NULLS LAST) AS risk,
        min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
        min(snapshot_date) FILTER (job_status = 'Replaced') AS replaced_on
    FROM workforce_snapshots
    WHERE employee_id IS NOT NULL
    GROUP BY employee_id
),
endings AS (
    SELECT risk AS automation_risk,
        CAST(coalesce(replaced_on, last_seen) - first_seen AS INTEGER) AS duration_days,
        CAST(sum(count(*)) OVER (PARTITION BY risk ORDER BY duration_days DESC) AS BIGINT)
            AS at_risk,
        count(replaced_on) AS replaced, count(*) - count(replaced_on) AS censored
    FROM followed
    WHERE replaced_on IS DISTINCT FROM first_seen
    GROUP BY risk, duration_days
)
SELECT *,
    product(1 - replaced / at_risk) OVER (PARTITION BY automation_risk ORDER BY duration_days)
        AS survival
FROM endings
