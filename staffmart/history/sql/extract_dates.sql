-- The dates that have an extract, each with its number and its neighbours.
SELECT snapshot_date,
    row_number() OVER in_order AS day_no,
    lag(snapshot_date) OVER in_order AS previous_date,
    lead(snapshot_date) OVER in_order AS next_date
FROM (SELECT DISTINCT snapshot_date FROM workforce_snapshots)
WINDOW in_order AS (ORDER BY snapshot_date)
