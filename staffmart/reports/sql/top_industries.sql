SELECT *
FROM (${reports.avg_productivity_by_industry})
ORDER BY round(avg_productivity, 6) DESC, industry NULLS LAST
LIMIT 20
