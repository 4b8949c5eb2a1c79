SELECT boro, count(*) AS num_rows,
    count(*) FILTER (critical_flag = 'Critical') AS critical_rows, critical_rows / num_rows AS critical_rate
FROM build_features_exploratory
GROUP BY boro
