SELECT * FROM destination_flsa_codes
