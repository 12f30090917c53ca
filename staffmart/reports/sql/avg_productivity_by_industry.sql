SELECT industry, avg(productivity_change_pct) AS avg_productivity
FROM (${operators.cleaned_records})
GROUP BY ALL
