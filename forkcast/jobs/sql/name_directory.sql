SELECT dba, row_number() OVER (ORDER BY dba) AS position FROM served_names
