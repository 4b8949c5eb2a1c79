-- The exploratory rows whose flag is one of the two outcomes.
SELECT *, (critical_flag = 'Critical')::INT AS outcome
FROM build_features_exploratory
WHERE critical_flag IN ('Critical', 'Not Critical')
