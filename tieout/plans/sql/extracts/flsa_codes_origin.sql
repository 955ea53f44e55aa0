SELECT * EXCLUDE (internal_code) FROM flsa_mappings
