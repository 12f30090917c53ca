SELECT * FROM workforce_records ORDER BY ALL NULLS LAST LIMIT 5
