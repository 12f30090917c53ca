WITH RECURSIVE usable AS (
    SELECT DISTINCT employee_id, row(*COLUMNS(* EXCLUDE (employee_id))) AS details
    FROM workforce_records
    WHERE employee_id <> 'UNKNOWN' AND salary_before_ai > 0 AND isfinite(salary_before_ai)
),
spokes AS (
    SELECT employee_id AS one, min(employee_id) OVER (PARTITION BY details) AS other
    FROM usable
    QUALIFY one <> other
),
links AS (SELECT one, other FROM spokes UNION SELECT other, one FROM spokes),
reached(employee_id, start) AS (
    SELECT other, other FROM spokes
    UNION
    SELECT other, start FROM reached JOIN links ON one = employee_id
)
SELECT employee_id, min(start) AS person_id, count(*) OVER (PARTITION BY min(start)) AS group_size
FROM reached
GROUP BY employee_id
