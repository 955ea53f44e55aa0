WITH subsets AS (
    SELECT [place FOR place IN [1, 2, 3, 4] IF mask & (1 << (place - 1)) > 0] AS places FROM range(1, 16) masks(mask)
), sizes AS (
    SELECT places, list_select([org_unit_id::TEXT, email_address, first_name, last_name], places) AS key,
        count(*) AS size
    FROM (SELECT *, unnest((SELECT list(places) FROM subsets)) AS places FROM app_user)
    GROUP BY ALL
)
SELECT array_to_string(list_select(['org_unit_id', 'email_address', 'first_name', 'last_name'], places), ',')
        AS key_columns,
    count(size) AS distinct_keys, count(*) FILTER (size = 1) AS unique_rows, coalesce(max(size), 0) AS largest_group,
    coalesce(sum(size) FILTER (list_count(key) < len(key)), 0)::BIGINT AS null_rows
FROM subsets LEFT JOIN sizes USING (places)
GROUP BY places
