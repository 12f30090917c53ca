WITH shares AS (
    SELECT snapshot_date, column_name, value,
        count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date, column_name) AS share
    FROM (SELECT DISTINCT * FROM workforce_snapshots)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (gender, education_level, job_role, industry,
        ai_adoption_level, automation_risk, upskilling_required, job_status))
    GROUP BY snapshot_date, column_name, value
),
compared AS (
    SELECT d.snapshot_date, column_name, value,
        sum(if(s.snapshot_date = d.previous_date, share, 0)) AS earlier,
        sum(if(s.snapshot_date = d.snapshot_date, share, 0)) AS later
    FROM (${history.extract_dates}) d
    JOIN shares s ON s.snapshot_date BETWEEN d.previous_date AND d.snapshot_date
    GROUP BY d.snapshot_date, column_name, value
)
SELECT snapshot_date, column_name, sum(abs(later - earlier)) / 2 AS distance,
    sum(if(value IS NULL, later, 0)) AS null_share,
    count(value) FILTER (later > 0 AND earlier = 0) AS new_values
FROM compared
GROUP BY snapshot_date, column_name
