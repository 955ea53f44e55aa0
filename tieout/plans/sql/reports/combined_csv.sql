SELECT user_id::TEXT AS _origin_id, nullif(expected[1], '') AS _origin_email_address,
    nullif(expected[2], '') AS _origin_first_name, nullif(expected[3], '') AS _origin_last_name,
    nullif(person_id, '') AS id,
    nullif(actual[1], '') AS email, nullif(actual[2], '') AS first_name, nullif(actual[3], '') AS last_name,
    sha256(array_to_string([coalesce(regexp_replace(text, '[\\|]', '\\\0', 'g'), '\N')
        FOR text IN expected], '||')) AS _hash_expected,
    sha256(array_to_string([coalesce(regexp_replace(text, '[\\|]', '\\\0', 'g'), '\N')
        FOR text IN actual], '||')) AS _hash_actual,
    reconciliation_status
FROM user_audit
