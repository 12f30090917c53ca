SELECT * EXCLUDE (change_id, change_type, changed_at, arrived_at), change_id
FROM (${operators.latest_changes})
WHERE change_type <> 'delete'
