WITH RECURSIVE cells AS (
    SELECT ai_adoption_level, industry, education_level, age_group, count(*) AS records
    FROM (${operators.enriched_records})
    WHERE ai_adoption_level IN ('Low', 'Medium', 'High')
    GROUP BY ALL
),
raked AS (
    SELECT *, CAST(1 AS DOUBLE) AS record_weight, 0 AS adjustments FROM cells
    UNION ALL
    SELECT ai_adoption_level, industry, education_level, age_group, records,
        record_weight
            * sum(records) OVER (PARTITION BY ai_adoption_level)
            * (sum(records) OVER (PARTITION BY value) / sum(records) OVER ())
            / sum(records * record_weight) OVER (PARTITION BY ai_adoption_level, value),
        adjustments + 1
    FROM (SELECT *, [industry, education_level, age_group][adjustments % 3 + 1] AS value FROM raked)
    WHERE adjustments < 60
)
SELECT * EXCLUDE (adjustments) FROM raked WHERE adjustments = 60
