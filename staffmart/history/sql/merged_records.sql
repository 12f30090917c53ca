-- The distinct records of the extract, after each employee's latest change.
SELECT DISTINCT * FROM workforce_records ANTI JOIN workforce_changes USING (employee_id)
UNION ALL
SELECT * EXCLUDE (change_id, change_type, changed_at, arrived_at)
FROM (${operators.latest_changes})
WHERE change_type <> 'delete'
