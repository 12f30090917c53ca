WITH sides AS (
    SELECT d.snapshot_date, s.* EXCLUDE (snapshot_date),
        bool_or(s.snapshot_date = d.previous_date) AS in_earlier,
        bool_or(s.snapshot_date = d.snapshot_date) AS in_later
    FROM (${history.extract_dates}) d
    JOIN workforce_snapshots s ON s.snapshot_date BETWEEN d.previous_date AND d.snapshot_date
    WHERE employee_id IS NOT NULL
    GROUP BY ALL
)
SELECT snapshot_date, employee_id,
    CASE WHEN NOT bool_or(in_earlier) THEN 'added' WHEN NOT bool_or(in_later) THEN 'removed'
        ELSE 'changed' END AS change_kind,
    if(count(*) FILTER (in_earlier) = 1 AND count(*) FILTER (in_later) = 1,
        ${quality.differing_columns}, NULL) AS changed_columns
FROM sides
GROUP BY snapshot_date, employee_id
HAVING bool_or(in_earlier <> in_later)
