SELECT industry, avg(salary_after_ai) AS avg_salary_after
FROM (${operators.cleaned_records})
GROUP BY ALL
