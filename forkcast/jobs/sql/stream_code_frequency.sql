SELECT violation_code, count(*) AS num_records, count(*) FILTER (critical_flag = 'Critical') AS critical_rows,
    1 / (num_records + 1e-5) * exp(-1 / (num_records + 1e-5)) AS violation_code_freq
FROM stripped_records
WHERE violation_code IS NOT NULL
GROUP BY violation_code
