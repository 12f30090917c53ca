SELECT industry, experience_level,
    count(*) FILTER (gender = 'Female') AS female_records,
    count(*) FILTER (gender = 'Male') AS male_records,
    median(salary_before_ai) FILTER (gender = 'Female')
        / median(salary_before_ai) FILTER (gender = 'Male') AS ratio_before,
    median(salary_after_ai) FILTER (gender = 'Female')
        / median(salary_after_ai) FILTER (gender = 'Male') AS ratio_after
FROM (${operators.enriched_records})
WHERE gender IN ('Female', 'Male') AND salary_before_ai > 0 AND salary_after_ai > 0
    AND isfinite(salary_before_ai) AND isfinite(salary_after_ai)
GROUP BY industry, experience_level
