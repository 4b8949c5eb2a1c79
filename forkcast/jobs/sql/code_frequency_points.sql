SELECT row_id, outcome, violation_code_freq, log10(nullif(violation_code_freq, 0)) AS log_freq FROM coded_outcomes
