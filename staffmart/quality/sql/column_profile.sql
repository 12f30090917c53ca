WITH texts AS (
    SELECT * EXCLUDE (age, years_experience, salary_before_ai, salary_after_ai,
        productivity_change_pct, work_hours_per_week, job_satisfaction)
    FROM workforce_records
),
numbers AS (
    SELECT CAST(COLUMNS('^(age|years_|salary_|productivity_|work_|job_satisfaction)') AS DOUBLE)
    FROM workforce_records
),
cells AS (
    FROM texts UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
    UNION ALL BY NAME
    FROM numbers UNPIVOT INCLUDE NULLS (number FOR name IN (COLUMNS(*)))
)
SELECT column_name,
    count(name) - count(text) - count(number) AS null_values,
    count(*) FILTER (isnan(number)) AS nan_values,
    count(DISTINCT text) + count(DISTINCT number) FILTER (NOT isnan(number)) AS distinct_values,
    min(number) FILTER (isfinite(number)) AS min_value,
    max(number) FILTER (isfinite(number)) AS max_value,
    avg(number) FILTER (isfinite(number)) AS mean_value,
    CAST(max(length(text)) AS INTEGER) AS max_length
FROM (DESCRIBE workforce_records)
LEFT JOIN cells ON name = column_name
GROUP BY column_name
