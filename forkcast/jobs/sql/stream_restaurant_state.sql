SELECT camis, count(*) AS num_records,
    count(*) FILTER (contains(action, 'Violations were cited')) AS num_violations,
    count(*) FILTER (critical_flag = 'Critical') AS num_critical,
    count(*) FILTER (critical_flag IN ('Not Critical', 'Not Applicable')) AS num_not_critical,
    num_critical / (num_not_critical + 1) AS critical_to_non_critical_ratio,
    max(inspection_date) AS last_date,
    last(violation_code ORDER BY inspection_date, row_id) AS last_violation_code
FROM stripped_records
WHERE camis IS NOT NULL AND inspection_date IS NOT NULL
GROUP BY camis
