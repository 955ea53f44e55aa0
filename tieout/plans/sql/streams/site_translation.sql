SELECT source_id AS src_site_id, entries, first_result, last_result, most_common_result
FROM choices WHERE lookup = 'site'
