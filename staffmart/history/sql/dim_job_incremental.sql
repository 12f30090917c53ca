SELECT job_role, industry, years_experience,
    row_number() OVER (ORDER BY first_change_id IS NOT NULL, job_role NULLS FIRST,
        industry NULLS FIRST, years_experience NULLS FIRST) AS job_key,
    first_change_id
FROM (
    SELECT job_role, industry, years_experience,
        if(count(change_id) = count(*), min(change_id), NULL) AS first_change_id
    FROM (
        FROM workforce_records
        UNION ALL BY NAME
        FROM workforce_changes WHERE change_type <> 'delete'
    )
    GROUP BY job_role, industry, years_experience
)
