WITH records AS (${history.merged_records}), ${plans.fitting_tables}
SELECT 'dim_employee' AS table_name, * FROM fitting_dim_employee
UNION ALL BY NAME SELECT 'dim_job' AS table_name, * FROM fitting_dim_job
UNION ALL BY NAME SELECT 'dim_ai' AS table_name, * FROM fitting_dim_ai
UNION ALL BY NAME SELECT 'fact_table' AS table_name, * FROM fitting_fact_table
