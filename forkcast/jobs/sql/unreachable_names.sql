SELECT dba,
    CASE WHEN dba NOT IN (SELECT dba FROM served_names) THEN 'trimmed'
        WHEN dba <> upper(replace(dba, 'ß', 'SS')) THEN 'case' END AS reason,
    num_records, num_restaurants
FROM (SELECT dba, count(*) AS num_records, count(DISTINCT camis) AS num_restaurants FROM clean_inspections GROUP BY dba)
WHERE reason IS NOT NULL
