-- Aggregate: the record columns in which the rows of a group are not all equal.
concat_ws(',',
    if(count(DISTINCT [age]) > 1, 'age', NULL),
    if(count(DISTINCT [gender]) > 1, 'gender', NULL),
    if(count(DISTINCT [education_level]) > 1, 'education_level', NULL),
    if(count(DISTINCT [job_role]) > 1, 'job_role', NULL),
    if(count(DISTINCT [industry]) > 1, 'industry', NULL),
    if(count(DISTINCT [years_experience]) > 1, 'years_experience', NULL),
    if(count(DISTINCT [ai_adoption_level]) > 1, 'ai_adoption_level', NULL),
    if(count(DISTINCT [automation_risk]) > 1, 'automation_risk', NULL),
    if(count(DISTINCT [upskilling_required]) > 1, 'upskilling_required', NULL),
    if(count(DISTINCT [job_status]) > 1, 'job_status', NULL),
    if(count(DISTINCT [salary_before_ai]) > 1, 'salary_before_ai', NULL),
    if(count(DISTINCT [salary_after_ai]) > 1, 'salary_after_ai', NULL),
    if(count(DISTINCT [productivity_change_pct]) > 1, 'productivity_change_pct', NULL),
    if(count(DISTINCT [work_hours_per_week]) > 1, 'work_hours_per_week', NULL),
    if(count(DISTINCT [job_satisfaction]) > 1, 'job_satisfaction', NULL)
)
