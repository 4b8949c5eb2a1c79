-- Each production name with its number of rows.
SELECT dba, count(*) AS num_records FROM build_features_deployed GROUP BY dba
