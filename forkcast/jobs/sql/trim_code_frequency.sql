SELECT row_id, violation_code_freq,
    quantile_cont(violation_code_freq, 0.01) OVER () AS low,
    quantile_cont(violation_code_freq, 0.99) OVER () AS high
FROM code_frequency_decay
QUALIFY violation_code_freq BETWEEN low AND high
