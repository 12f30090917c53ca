SELECT job_status, count(*) AS records FROM (${operators.cleaned_records}) GROUP BY ALL
