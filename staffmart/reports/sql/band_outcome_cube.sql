SELECT coalesce(age_group, 'All') AS age_group,
    coalesce(experience_level, 'All') AS experience_level,
    count(*) AS records,
    avg(if(job_status = 'Replaced', 1, 0)) AS replaced_share,
    avg(productivity_change_pct) AS avg_productivity,
    avg(salary_change_percent) FILTER (salary_before_ai > 0 AND isfinite(salary_change_percent))
        AS avg_change_percent
FROM (${operators.enriched_records}) AS enriched
GROUP BY CUBE (enriched.age_group, enriched.experience_level)
