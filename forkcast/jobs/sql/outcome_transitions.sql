SELECT prev_critical, critical_flag, count(*) AS num_rows FROM build_features_exploratory GROUP BY ALL
