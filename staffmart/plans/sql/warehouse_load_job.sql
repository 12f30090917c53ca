WITH records AS (SELECT DISTINCT * FROM workforce_records)
SELECT * FROM (${plans.load_counts})
