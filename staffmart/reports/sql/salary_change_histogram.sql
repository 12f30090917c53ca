SELECT *,
    records / sum(records) OVER (PARTITION BY ai_adoption_level) AS share,
    sum(records) OVER (PARTITION BY ai_adoption_level ORDER BY bin_start)
        / sum(records) OVER (PARTITION BY ai_adoption_level) AS cumulative_share
FROM (
    SELECT ai_adoption_level,
        CAST(least(greatest(floor(percent / 5) * 5, -100), 100) AS INTEGER) AS bin_start,
        count(*) AS records
    FROM (${reports.records_with_percent})
    WHERE percent IS NOT NULL
    GROUP BY ALL
)
