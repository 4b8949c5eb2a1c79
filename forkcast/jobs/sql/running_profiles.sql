-- The profile of each record's name, from its rows up to and including that record.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY dba ORDER BY inspection_date, row_id) AS num_records
    FROM build_features_deployed
), blends AS (
    SELECT dba, num_records, feature,
        0.6 * value + 0.4 * avg(value) OVER (PARTITION BY dba, feature ORDER BY num_records) AS blend
    FROM numbered UNPIVOT (value FOR feature IN (
        score, num_inspections, violation_percentage, inspection_year, inspection_month, percentage_critical,
        percentage_not_critical, critical_to_non_critical_ratio, violation_code_freq, violation_code_freq_by_camis
    ))
), recent AS (
    SELECT dba, num_records, feature,
        list(value) OVER (PARTITION BY dba, feature ORDER BY num_records ROWS 9 PRECEDING) AS last_ten
    FROM numbered
    UNPIVOT (value FOR feature IN (
        action, boro, cuisine_description, prev_violation_code, prev_critical, critical_flag
    ))
), modes AS (
    SELECT dba, num_records, feature, value
    FROM (SELECT dba, num_records, feature, unnest(last_ten) AS value FROM recent)
    GROUP BY dba, num_records, feature, value
    QUALIFY row_number() OVER (PARTITION BY dba, num_records, feature ORDER BY count(*) DESC, value) = 1
), numbers AS (
    SELECT * FROM blends PIVOT (first(blend) FOR feature IN (
        'score', 'num_inspections', 'violation_percentage', 'inspection_year', 'inspection_month',
        'percentage_critical', 'percentage_not_critical', 'critical_to_non_critical_ratio', 'violation_code_freq',
        'violation_code_freq_by_camis'
    ))
), texts AS (
    SELECT * FROM modes PIVOT (first(value) FOR feature IN (
        'action', 'boro', 'cuisine_description', 'prev_violation_code', 'prev_critical', 'critical_flag'
    ))
)
SELECT dba, num_records, score, action, num_inspections, violation_percentage, inspection_year, inspection_month,
    percentage_critical, percentage_not_critical, critical_to_non_critical_ratio, boro, cuisine_description,
    prev_violation_code, prev_critical, violation_code_freq, violation_code_freq_by_camis, critical_flag
FROM numbers JOIN texts USING (dba, num_records)
