WITH records AS (${plans.delivered_records}),
cleaned AS (${operators.enriched})
SELECT 'clean_rows' AS report, CAST(NULL AS VARCHAR) AS label, CAST(count(*) AS DOUBLE) AS value,
    CAST(NULL AS INTEGER) AS place
FROM cleaned
UNION ALL
SELECT 'status_count', job_status, count(*), NULL FROM cleaned GROUP BY job_status
UNION ALL
SELECT 'avg_salary', industry, avg(salary_after_ai), NULL FROM cleaned GROUP BY industry
UNION ALL
SELECT 'top_productivity', industry, avg(productivity_change_pct) AS mean,
    CAST(row_number() OVER (ORDER BY round(mean, 6) DESC, industry NULLS LAST) AS INTEGER) AS place
FROM cleaned
GROUP BY industry
QUALIFY place <= 20
