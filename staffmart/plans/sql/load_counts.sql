-- The outcome of loading the star of a relation of distinct raw records, named records.
WITH ${plans.fitting_tables}
SELECT table_name, stored_rows, stored_rows - loaded_rows AS rejected_rows, loaded_rows
FROM (VALUES
    ('dim_employee', (SELECT count(*) FROM dim_employee),
        (SELECT count(*) FROM fitting_dim_employee)),
    ('dim_job', (SELECT count(*) FROM dim_job), (SELECT count(*) FROM fitting_dim_job)),
    ('dim_ai', (SELECT count(*) FROM dim_ai), (SELECT count(*) FROM fitting_dim_ai)),
    ('fact_table', (SELECT count(*) FROM fact_table), (SELECT count(*) FROM fitting_fact_table))
) AS sizes(table_name, stored_rows, loaded_rows)
