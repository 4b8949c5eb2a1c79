SELECT row_id,
    ln(1 + violation_code_freq) AS log_freq,
    ln(1 + violation_code_freq_by_camis) AS log_share,
    coalesce(violation_code_freq / nullif(max(violation_code_freq) OVER (), 0), 0) AS relative_freq
FROM code_frequency_decay JOIN restaurant_code_share USING (row_id)
