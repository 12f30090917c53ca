WITH records AS (${plans.delivered_records}), ${plans.fitting_tables}
SELECT * FROM fitting_fact_table
