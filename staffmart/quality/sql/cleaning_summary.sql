SELECT
    (SELECT count(*) FROM workforce_records) AS raw_rows,
    count(*) AS clean_rows,
    (SELECT count(*) FROM workforce_records) - count(*) AS repeats_dropped,
    count(*) FILTER (productivity_change_pct IS NULL OR isnan(productivity_change_pct))
        AS productivity_filled,
    count(*) FILTER (job_satisfaction IS NULL) AS satisfaction_filled,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM (${operators.cleaned_records})))
        AS equal_after_fill,
    count(*) FILTER (salary_before_ai IS NULL OR salary_after_ai IS NULL OR salary_before_ai = 0)
        AS percent_undefined
FROM (SELECT DISTINCT * FROM workforce_records)
