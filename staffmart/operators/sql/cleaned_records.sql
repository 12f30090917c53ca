SELECT * EXCLUDE (salary_change, salary_change_percent, age_group, experience_level)
FROM (${operators.enriched_records})
