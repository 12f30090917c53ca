SELECT industry, education_level, automation_risk,
    count(*) AS records,
    count(*) FILTER (upskilling_required = 'Yes') AS need_upskilling,
    need_upskilling / records AS upskilling_share,
    coalesce(sum(salary_after_ai)
        FILTER (upskilling_required = 'Yes' AND isfinite(salary_after_ai)), 0) AS payroll_to_upskill
FROM (SELECT DISTINCT * FROM workforce_records)
GROUP BY industry, education_level, automation_risk
