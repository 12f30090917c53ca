SELECT DISTINCT employee_id, age, gender, education_level FROM workforce_records
