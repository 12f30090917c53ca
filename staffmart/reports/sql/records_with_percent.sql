-- The distinct raw records, with their salary change in percent where statistics can use it.
SELECT * EXCLUDE (change), if(salary_before_ai > 0 AND isfinite(change), change, NULL) AS percent
FROM (
    SELECT DISTINCT *, (salary_after_ai - salary_before_ai) / nullif(salary_before_ai, 0) * 100
        AS change
    FROM workforce_records
)
