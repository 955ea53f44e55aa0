WITH days AS (
    SELECT DISTINCT changed_at::DATE AS audit_date FROM changes
), nightly AS (
    SELECT audit_date, person_id, last(identity ORDER BY changed_at, change_id) AS state
    FROM days JOIN all_states ON changed_at::DATE <= audit_date
    GROUP BY audit_date, person_id
), counts AS (
    SELECT audit_date, count(u.id) FILTER (state IS NOT DISTINCT FROM u.identity) AS matches,
        count(u.id) FILTER (state IS NOT NULL AND state IS DISTINCT FROM u.identity) AS mismatches,
        (SELECT count(*) FROM app_user) - matches - mismatches AS missing,
        count(state) FILTER (u.id IS NULL) AS extra
    FROM nightly LEFT JOIN keyed_users u ON person_key = person_id
    GROUP BY audit_date
)
SELECT *, round_even(1000 * matches / greatest(matches + mismatches + missing + extra, 1), 0) / 10 AS match_pct
FROM counts
