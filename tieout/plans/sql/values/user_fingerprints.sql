SELECT id,
    sha256(array_to_string([coalesce(regexp_replace(text, '[\\|]', '\\\0', 'g'), '\N')
        FOR text IN [email_address, first_name, last_name, notes]], '||')) AS row_hash
FROM app_user
