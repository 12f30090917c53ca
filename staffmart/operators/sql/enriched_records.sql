WITH records AS (SELECT DISTINCT * FROM workforce_records)
${operators.enriched}
