SELECT * FROM running_profiles JOIN served_names USING (dba, num_records)
