-- The enriched form of a relation of distinct raw records, named records.
SELECT
    * REPLACE (
        coalesce(nullif(productivity_change_pct, 'NaN'), 0) AS productivity_change_pct,
        coalesce(job_satisfaction, 0) AS job_satisfaction
    ),
    salary_after_ai - salary_before_ai AS salary_change,
    salary_change / nullif(salary_before_ai, 0) * 100 AS salary_change_percent,
    CASE WHEN age < 30 THEN 'Young' WHEN age < 50 THEN 'Mid' ELSE 'Senior' END AS age_group,
    CASE WHEN years_experience < 3 THEN 'Junior' WHEN years_experience < 10 THEN 'Mid'
        ELSE 'Senior' END AS experience_level
FROM records
