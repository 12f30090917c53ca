SELECT * EXCLUDE (job_satisfaction, age_group, experience_level)
FROM (${operators.enriched_records})
