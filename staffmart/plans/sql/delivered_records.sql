-- The distinct raw records of the whole delivery.
SELECT DISTINCT * EXCLUDE (file_id) FROM (${plans.csv_typed_read})
