WITH records AS (${plans.delivered_records})
${operators.facts}
