SELECT decile_before, decile_after, count(*) AS records,
    count(*) / sum(count(*)) OVER (PARTITION BY decile_before) AS share
FROM (
    SELECT
        CAST(1 + 10 * (rank() OVER (ORDER BY salary_before_ai) - 1) // count(*) OVER () AS INTEGER)
            AS decile_before,
        CAST(1 + 10 * (rank() OVER (ORDER BY salary_after_ai) - 1) // count(*) OVER () AS INTEGER)
            AS decile_after
    FROM (SELECT DISTINCT * FROM workforce_records)
    WHERE isfinite(salary_before_ai) AND isfinite(salary_after_ai)
)
GROUP BY decile_before, decile_after
