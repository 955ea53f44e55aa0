SELECT * EXCLUDE (flsa_value) FROM flsa_mappings WHERE internal_code IS NOT NULL AND flsa_value IS NULL
