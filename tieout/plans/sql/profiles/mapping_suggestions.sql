WITH sources AS (
    SELECT DISTINCT source_column, unnest([1, 2, 3]) AS rule_no,
        unnest([text, if(upper(trim(text, $SPACE)) IN ('TRUE', '1'), '1', '0'),
            upper(replace(trim(text, $SPACE), 'ß', 'ss'))]) AS value
    FROM (UNPIVOT app_user ON email_address, first_name, last_name, is_active, org_name
        INTO NAME source_column VALUE text)
), targets AS (
    SELECT DISTINCT target_column, unnest([1, 2, 3]) AS rule_no,
        unnest([text, if(upper(trim(text, $SPACE)) IN ('TRUE', '1'), '1', '0'), clean_name]) AS value
    FROM (UNPIVOT person ON email, first_name, last_name, active_flag, organisation_name
        INTO NAME target_column VALUE text)
    JOIN unprefixed_names ON name = text
), tried AS (
    SELECT ['email_address', 'first_name', 'last_name', 'is_active', 'org_name'][place // 15 + 1] AS source_column,
        ['email', 'first_name', 'last_name', 'active_flag', 'organisation_name'][place % 5 + 1] AS target_column,
        place // 5 % 3 + 1 AS rule_no, place
    FROM range(75) places(place)
), shared AS (
    SELECT source_column, target_column, rule_no, count(*) AS in_both
    FROM sources JOIN targets USING (rule_no, value) GROUP BY ALL
)
SELECT source_column, target_column, ['direct', 'bool_to_int', 'strip_prefix'][rule_no] AS rule,
    coalesce(in_both, 0) AS shared_values, coalesce(in_both / (in_source + in_target - in_both), 0) AS overlap,
    shared_values > 0
        AND row_number() OVER (PARTITION BY source_column ORDER BY shared_values DESC, place) = 1 AS suggested
FROM tried
LEFT JOIN shared USING (source_column, target_column, rule_no)
LEFT JOIN (SELECT source_column, rule_no, count(*) AS in_source FROM sources GROUP BY ALL)
    USING (source_column, rule_no)
LEFT JOIN (SELECT target_column, rule_no, count(*) AS in_target FROM targets GROUP BY ALL)
    USING (target_column, rule_no)
