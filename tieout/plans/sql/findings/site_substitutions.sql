WITH cells AS (
    SELECT 'origin' AS side, site_key, unnest(['site_name', 'abbreviation', 'timezone']) AS column_name,
        unnest([upper(replace(trim(name, $SPACE), 'ß', 'ss')), short_code, time_zone]) AS value
    FROM origin_sites LEFT JOIN site_keys ON source_id = origin_site_id
    UNION
    SELECT 'destination', dest_site_id, unnest(['site_name', 'abbreviation', 'timezone']),
        unnest([clean_name, abbreviation, timezone])
    FROM destination_sites LEFT JOIN unprefixed_names n ON n.name = site_name
), sole AS (
    SELECT * FROM cells QUALIFY count(*) OVER (PARTITION BY side, site_key, column_name) = 1
)
SELECT e.column_name, e.value AS expected, a.value AS actual, count(*) AS keys
FROM sole e JOIN sole a ON e.site_key IS NOT DISTINCT FROM a.site_key AND e.column_name = a.column_name
WHERE e.side = 'origin' AND a.side = 'destination' AND e.value IS DISTINCT FROM a.value
GROUP BY ALL
HAVING count(*) >= 2
