WITH strata AS (
    SELECT industry, job_role,
        CASE WHEN years_experience < 3 THEN 1 WHEN years_experience < 10 THEN 2 ELSE 3 END AS band,
        count(*) FILTER (ai_adoption_level = 'High') AS highs,
        count(*) FILTER (ai_adoption_level = 'Low') AS lows,
        avg(productivity_change_pct) FILTER (ai_adoption_level = 'High') AS high,
        avg(productivity_change_pct) FILTER (ai_adoption_level = 'Low') AS low
    FROM (SELECT DISTINCT * FROM workforce_records)
    WHERE industry IS NOT NULL AND job_role IS NOT NULL AND isfinite(productivity_change_pct)
    GROUP BY ALL
)
SELECT industry, count(*) AS strata,
    CAST(sum(highs) AS BIGINT) AS high_records,
    CAST(sum(lows) AS BIGINT) AS low_records,
    sum(high * highs) / sum(highs) AS high_mean,
    sum(low * highs) / sum(highs) AS matched_low_mean
FROM strata
WHERE highs > 0 AND lows > 0
GROUP BY industry
