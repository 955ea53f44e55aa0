-- DuckDB measures edit distance in bytes, so each pair is first rewritten in one-byte letters.
WITH named AS (
    SELECT *, coalesce(expected, actual) AS own,
        lower(nullif(trim(own[2], $SPACE), '') || ' ' || nullif(trim(own[3], $SPACE), '')) AS name
    FROM user_audit
), same_site AS (
    SELECT u.user_id, p.person_id, string_split(u.name, '') AS wanted, string_split(p.name, '') AS offered,
        list_distinct(wanted || offered) AS letters
    FROM named u JOIN named p ON p.home_site_id = u.site_key AND abs(length(u.name) - length(p.name)) <= 2
    WHERE u.reconciliation_status = 'MISSING_IN_DEST' AND p.reconciliation_status = 'EXTRA_IN_DEST'
), measured AS (
    SELECT user_id, person_id, levenshtein(
        array_to_string([chr(list_position(letters, letter)) FOR letter IN wanted], ''),
        array_to_string([chr(list_position(letters, letter)) FOR letter IN offered], ''))::INT AS edits
    FROM same_site
)
SELECT user_id, first(person_id ORDER BY edits, person_id) AS person_id, min(edits) AS distance,
    count(DISTINCT person_id) AS candidates
FROM measured WHERE edits <= 2
GROUP BY user_id
