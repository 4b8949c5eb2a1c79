SELECT *
FROM build_features_exploratory
QUALIFY row_number() OVER (PARTITION BY camis ORDER BY inspection_date DESC, row_id DESC) = 1
