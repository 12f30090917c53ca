WITH labels AS (
    SELECT column_name, label, count(*) AS records,
        trim(regexp_replace(lower(label),
            '[\s\v\x{85}\x{A0}\x{2007}\x{2028}\x{2029}\x{202F}]+', ' ', 'g'), ' ') AS form
    FROM (SELECT DISTINCT * FROM workforce_records)
    UNPIVOT (label FOR column_name IN (gender, education_level, job_role, industry,
        ai_adoption_level, automation_risk, upskilling_required, job_status))
    GROUP BY column_name, label
)
SELECT column_name, label,
    first_value(if(form = '', NULL, label))
        OVER (PARTITION BY column_name, form ORDER BY records DESC, label) AS standard_label,
    records
FROM labels
