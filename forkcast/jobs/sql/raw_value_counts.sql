-- How often each raw field holds each value, null included.
SELECT column_name, value, count(*) AS num_rows
FROM inspections UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    camis, dba, boro, zipcode, cuisine_description, inspection_date, action, violation_code, critical_flag, score, grade
))
GROUP BY column_name, value
