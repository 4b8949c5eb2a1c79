SELECT request_id, count(dba) AS num_names,
    coalesce(sum(served.num_records), 0)::BIGINT AS num_records,
    first(dba ORDER BY served.num_records DESC, dba) AS best_dba
FROM lookup_requests
LEFT JOIN served_names AS served ON trim(upper(replace(dba, 'ß', 'SS')), $white_space) = trim(dba_input, $white_space)
GROUP BY request_id
