WITH paid AS (
    FROM (SELECT DISTINCT * FROM workforce_records)
    WHERE isfinite(salary_before_ai) AND isfinite(salary_after_ai)
        AND salary_before_ai >= 0 AND salary_after_ai >= 0
),
grains AS (
    SELECT 'industry' AS grain, industry, salary_before_ai, salary_after_ai FROM paid
    UNION ALL
    SELECT 'total', NULL, salary_before_ai, salary_after_ai FROM (SELECT 1) LEFT JOIN paid ON true
),
-- A salary's margin is the number of lower salaries less the number of higher ones.
margins AS (
    SELECT *,
        rank() OVER (peers ORDER BY salary_before_ai)
            - rank() OVER (peers ORDER BY salary_before_ai DESC) AS margin_before,
        rank() OVER (peers ORDER BY salary_after_ai)
            - rank() OVER (peers ORDER BY salary_after_ai DESC) AS margin_after
    FROM grains
    WINDOW peers AS (PARTITION BY grain, industry)
)
SELECT grain, industry, count(salary_before_ai) AS records,
    sum(margin_before * salary_before_ai) / nullif(records * sum(salary_before_ai), 0)
        AS gini_before,
    sum(margin_after * salary_after_ai) / nullif(records * sum(salary_after_ai), 0) AS gini_after
FROM margins
GROUP BY grain, industry
