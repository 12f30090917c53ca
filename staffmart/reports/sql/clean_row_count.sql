SELECT count(*) AS clean_rows FROM (${operators.cleaned_records})
