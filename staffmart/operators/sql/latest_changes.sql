-- The change that decides about each employee.
SELECT *
FROM workforce_changes
WHERE employee_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY changed_at DESC, change_id DESC) = 1
