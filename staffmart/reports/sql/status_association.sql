WITH names(attribute) AS (
    SELECT unnest(['gender', 'education_level', 'job_role', 'industry', 'ai_adoption_level',
        'automation_risk', 'upskilling_required'])
),
answers AS (
    SELECT attribute, value, job_status
    FROM (SELECT DISTINCT * FROM workforce_records)
    UNPIVOT (value FOR attribute IN (gender, education_level, job_role, industry,
        ai_adoption_level, automation_risk, upskilling_required))
    WHERE job_status IN ('Unchanged', 'Modified', 'Replaced')
),
cells AS (
    SELECT attribute, value, job_status, coalesce(cell, 0) AS observed,
        of_value * of_status / sum(cell) OVER (PARTITION BY attribute) AS expected
    FROM (SELECT attribute, value, count(*) AS of_value FROM answers GROUP BY ALL)
    JOIN (SELECT attribute, job_status, count(*) AS of_status FROM answers GROUP BY ALL)
        USING (attribute)
    LEFT JOIN (SELECT *, count(*) AS cell FROM answers GROUP BY ALL)
        USING (attribute, value, job_status)
),
tests AS (
    SELECT attribute, CAST(coalesce(sum(observed), 0) AS BIGINT) AS records,
        count(DISTINCT value) AS r, count(DISTINCT job_status) AS c,
        sum((observed - expected) ** 2 / expected) AS statistic
    FROM names LEFT JOIN cells USING (attribute)
    GROUP BY attribute
)
SELECT attribute, records,
    if(least(r, c) > 1, statistic, NULL) AS chi_square,
    if(least(r, c) > 1, (r - 1) * (c - 1), NULL) AS degrees_of_freedom,
    sqrt(chi_square / (records * (least(r, c) - 1))) AS cramers_v
FROM tests
