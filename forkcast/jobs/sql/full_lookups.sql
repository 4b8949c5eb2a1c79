WITH recent AS (SELECT dba, list(row_id ORDER BY recency) AS row_ids FROM recent_records_by_name GROUP BY dba)
SELECT asked.request_id, dba_input, asked.num_records, best_dba, partly.num_names AS partial_matches,
    listed.position, row_ids[1] AS latest_row_id, row_ids AS recent_row_ids, profile.* EXCLUDE (name)
FROM lookup_requests AS asked
JOIN tolerant_lookup AS loose ON loose.request_id = asked.request_id
LEFT JOIN partial_name_search AS partly ON fragment = CASE WHEN NOT found THEN trim(dba_input, $white_space) END
LEFT JOIN name_directory AS listed ON listed.dba = dba_input
LEFT JOIN recent ON recent.dba = dba_input
LEFT JOIN encoded_profiles AS profile ON profile.name = dba_input
