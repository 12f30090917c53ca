SELECT job_status, count(*) AS fact_rows FROM (${plans.delivered_records}) GROUP BY ALL
