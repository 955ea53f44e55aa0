WITH entries AS (
    SELECT * FROM (
        SELECT 'user' AS lookup, src_user_id AS source_id, trim(dest_person_id, $SPACE) AS result, ord FROM id_lookup
        UNION ALL SELECT 'site', src_site_id, trim(dest_site_id, $SPACE), ord FROM id_lookup
        UNION ALL SELECT 'company', src_group_id, trim(dest_org_id, $SPACE), ord FROM id_lookup
    ) WHERE source_id IS NOT NULL AND result <> ''
), choices AS (
    SELECT lookup, source_id, count(*) AS entries, count(DISTINCT result) AS results,
        first(result ORDER BY ord) AS first_result, last(result ORDER BY ord) AS last_result,
        first(result ORDER BY votes DESC, ord) AS most_common_result
    FROM (SELECT *, count(*) OVER (PARTITION BY lookup, source_id, result) AS votes FROM entries)
    GROUP BY lookup, source_id
), person_keys AS (
    SELECT source_id, last_result AS person_key FROM choices WHERE lookup = 'user'
), site_keys AS (
    SELECT source_id, most_common_result AS site_key FROM choices WHERE lookup = 'site'
), company_keys AS (
    SELECT source_id, first_result AS company_key FROM choices WHERE lookup = 'company'
), keyed_users AS (
    SELECT u.*, person_key, site_key, [email_address, first_name, last_name] AS identity
    FROM app_user u
    LEFT JOIN person_keys p ON p.source_id = u.id
    LEFT JOIN site_keys s ON s.source_id = u.org_unit_id
), people AS (
    SELECT *, [email, first_name, last_name] AS identity FROM person
), user_audit AS (
    SELECT u.id AS user_id, coalesce(person_key, p.id) AS person_id, u.identity AS expected, p.identity AS actual,
        org_unit_id, site_key, home_site_id, group_id, loaded_at,
        CASE WHEN p.id IS NULL THEN 'MISSING_IN_DEST' WHEN u.id IS NULL THEN 'EXTRA_IN_DEST'
            WHEN u.identity IS NOT DISTINCT FROM p.identity THEN 'MATCH' ELSE 'MISMATCH'
        END AS reconciliation_status
    FROM keyed_users u FULL JOIN people p ON p.id = person_key
), changes AS (
    SELECT DISTINCT *, if(is_delete, NULL, [email, first_name, last_name]) AS identity FROM person_change
), loaded_states AS (
    SELECT id AS person_id, identity FROM people
    QUALIFY 1 = row_number() OVER (PARTITION BY id
        ORDER BY loaded_at DESC, email DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST)
), all_states AS (
    SELECT person_id, identity, changed_at, change_id FROM changes
    UNION ALL SELECT person_id, identity, TIMESTAMP '-infinity', NULL FROM loaded_states
), final_states AS (
    SELECT * FROM all_states
    QUALIFY 1 = row_number() OVER (PARTITION BY person_id ORDER BY changed_at DESC, change_id DESC)
), unprefixed_names AS (
    WITH RECURSIVE steps(name, rest, may_go_on, step) AS (
        SELECT name, trim(name, $SPACE), true, 0
        FROM (
            SELECT group_name AS name FROM org_group
            UNION SELECT unnest([email, first_name, last_name, active_flag, organisation_name]) FROM person
        )
        UNION ALL
        SELECT name, if(drops, trim(tail, $SPACE), rest), drops, step + 1
        FROM (
            SELECT *, split_part(rest, '_', 1) AS token, rest[length(token) + 2:] AS tail,
                token <> '' AND token = translate(token, $SPACE, '') AND tail <> '' AND NOT contains(tail, chr(10))
                    AND (step = 0 OR regexp_full_match(token, '[a-z0-9]+')) AS drops
            FROM steps WHERE may_go_on
        )
    )
    SELECT name, upper(replace(arg_max(rest, step), 'ß', 'ss')) AS clean_name FROM steps GROUP BY name
), origin_departments AS (
    SELECT DISTINCT u.group_id AS origin_group_id,
        if(setting_name IN ('Default', 'All Locations'), 'Campus-Wide', setting_name) AS dept_name,
        (setting_name IS NOT NULL)::BIGINT AS record_count, 'unit' AS dept_type,
        'origin_group_id,dept_name' AS unique_key
    FROM unit_setting s JOIN org_unit u ON u.id = s.org_unit_id
    WHERE source_table = 'dept_aggregate' AND u.group_id IS NOT NULL
), destination_departments AS (
    SELECT DISTINCT group_id AS dest_org_id, group_name AS dept_name, 'unit' AS dept_type,
        (group_name IS NOT NULL)::BIGINT AS record_count
    FROM org_group_map JOIN org_group ON id = related_group_id
    WHERE group_type = 'Department' AND group_id IS NOT NULL
        AND relationship_type_id IS NOT NULL AND deactivation_date IS NULL
), origin_employees AS (
    SELECT org_unit_id, email_address AS email, first_name || ' ' || last_name AS full_name, id AS employee_id,
        1::BIGINT AS record_count, 'employee' AS entity_type
    FROM app_user
    WHERE org_unit_id IN (SELECT id FROM org_unit) AND role_id IS NOT NULL AND pay_code_id IS NOT NULL
        AND home_org_unit_id IS NULL AND employment_type NOT IN ('agency', 'contractor')
        AND (employment_status IN ('active', 'inactive')
            OR employment_status = 'terminated' AND end_date > '2025-01-01')
        AND created_date <= '2025-12-31'
), destination_employees AS (
    SELECT home_site_id AS dest_site_id, email, concat(first_name, ' ', last_name) AS full_name, id AS person_id,
        1::BIGINT AS record_count
    FROM (SELECT DISTINCT id, home_site_id, external_id, email, first_name, last_name FROM person)
    WHERE home_site_id IS NOT NULL
), origin_sites AS (
    SELECT group_id AS origin_group_id, id AS origin_site_id, unit_name AS name, short_code, time_zone, external_ref_id
    FROM org_unit WHERE is_disabled IS FALSE AND is_demo IS FALSE AND is_archived IS FALSE
), destination_sites AS (
    SELECT site.id AS dest_site_id, site.group_name AS site_name, place.location_name AS name, place.abbreviation,
        place.time_zone AS timezone, place.address.street, place.address.city, place.address.state_code AS state,
        place.address.zip, place.address.phone_number AS phonenumber
    FROM org_group_map
    JOIN org_group company ON company.id = group_id AND company.group_type = 'Company'
    JOIN (SELECT *, unnest(locations) AS place FROM org_group WHERE group_type = 'Site') site
        ON site.id = related_group_id
    WHERE relationship_type_id IS NOT NULL AND place.location_type = 'Building' AND place.address IS NOT NULL
), origin_flags AS (
    SELECT org_unit_id AS origin_site_id, feature_key AS feature_flag
    FROM unit_setting WHERE source_table = 'feature_flag_enabled' AND org_unit_id IS NOT NULL
), destination_flags AS (
    SELECT group_id AS dest_site_id, is_enabled AS feature_flag FROM group_setting
    WHERE source_table = 'FeatureFlagEnabled' AND group_id IS NOT NULL
        AND feature_id = '00000000-0000-4000-8000-000000000001'
), flsa_mappings AS (
    SELECT group_id AS origin_group_id, org_unit_id AS origin_site_id, vendor_code AS flsa_code, internal_code,
        if(regexp_full_match(internal_code, ' *[+-]?[0-9]+ *'),
            try_cast(try_cast(internal_code AS INT)::BIGINT - 1 AS INT), NULL) AS flsa_value
    FROM unit_setting WHERE source_table = 'integration_mapping' AND mapping_type_id = 19 AND org_unit_id IS NOT NULL
), destination_flsa_codes AS (
    SELECT id, group_id AS dest_site_id, flsa_code, flsa_value
    FROM group_setting WHERE source_table = 'FlsaCodeMap' AND group_id IS NOT NULL
), origin_reasons AS (
    SELECT DISTINCT trim(setting_name, ' ') AS reason_value, u.group_id AS origin_group_id, true AS is_active
    FROM unit_setting s JOIN org_unit u ON u.id = s.org_unit_id
    WHERE source_table = 'time_off_reason' AND u.group_id IS NOT NULL
        AND NOT contains(lower(setting_name), 'do not use')
), destination_reasons AS (
    SELECT group_id AS dest_org_id, reason_value, is_active
    FROM group_setting WHERE source_table = 'TimeOffReason' AND group_id IS NOT NULL
), csv_records AS (
    SELECT file_name, record_no, record_no = min(record_no) OVER (PARTITION BY file_name) AS is_header,
        [if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
            FOR cell IN regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM local_file
), csv_headers AS (
    SELECT *, trim(translate(raw_header, chr(8203) || chr(65279), ''), $SPACE) AS clean_header,
        lower(clean_header) AS folded_header
    FROM (
        SELECT file_name, generate_subscripts(cells, 1)::INT AS position, unnest(cells) AS raw_header
        FROM csv_records WHERE is_header
    )
), mapping_cells AS (
    SELECT ord, mapping_file, nullif(trim(source_column, $SPACE), '') AS source_column,
        nullif(trim(target_column, $SPACE), '') AS target_column,
        coalesce(nullif(lower(trim(rule_type, $SPACE)), ''), 'direct') AS rule,
        coalesce(upper(trim(is_key, $SPACE)) IN ('Y', 'YES', 'TRUE', '1'), false) AS is_key,
        if(side IN ('SOURCE', 'TARGET'), side, 'BOTH') AS apply_on, params IS NOT NULL AS params_valid,
        if(json_type(params, 'lookup_column') = 'VARCHAR', params ->> 'lookup_column', NULL) AS lookup_column,
        if(json_type(params, 'return_column') = 'VARCHAR', params ->> 'return_column', NULL) AS return_column,
        if(json_type(params, 'dedupe') = 'VARCHAR', lower(params ->> 'dedupe'), NULL) AS dedupe,
        coalesce(trim(cardinality_hint, $SPACE), '') AS cardinality_hint
    FROM (
        SELECT *, upper(trim(apply_on, $SPACE)) AS side, coalesce(nullif(trim(rule_params, $SPACE), ''), '{}') AS text,
            if(json_valid(text) AND starts_with(text, '{'), text, NULL) AS params
        FROM column_mapping
    )
), catalogue_sides AS (
    SELECT ord, dataset_name, upper(enabled) AS flag, mapping_file, unnest(['origin', 'destination']) AS side,
        unnest([origin_db_key, destination_db_key]) AS db_key,
        unnest([origin_query_file, destination_query_file]) AS file_name
    FROM run_control WHERE sheet = 'catalogue'
)
