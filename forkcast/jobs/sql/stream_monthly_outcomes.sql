SELECT coalesce(boro, 'N/A') AS boro,
    year(inspection_date)::INT AS inspection_year, month(inspection_date)::INT AS inspection_month,
    count(*) AS num_records, count(*) FILTER (critical_flag = 'Critical') AS critical_rows,
    critical_rows / num_records AS critical_rate
FROM stripped_records
WHERE inspection_date IS NOT NULL
GROUP BY 1, 2, 3
