WITH records AS (${history.merged_records})
${operators.facts}
