WITH cells AS (
    SELECT side, unnest(['email', 'first_name', 'last_name', 'notes']) AS column_name, unnest(texts) AS value
    FROM (
        SELECT 'origin' AS side, [email_address, first_name, last_name, notes] AS texts FROM app_user
        UNION ALL SELECT 'destination', [email, first_name, last_name, notes] FROM person
    )
), counted AS (
    SELECT *, count(value) OVER (PARTITION BY side, column_name, value) AS uses FROM cells
), profiled AS (
    SELECT side, unnest(['email', 'first_name', 'last_name', 'notes']) AS column_name
    FROM (VALUES ('origin'), ('destination')) sides(side)
)
SELECT side, column_name, count(uses) AS row_count, count(uses) - count(value) AS null_rows,
    count(*) FILTER (trim(value, $SPACE) = '') AS blank_rows, count(DISTINCT value) AS distinct_values,
    max(length(value))::INT AS max_length, first(value ORDER BY uses DESC, value) AS top_value,
    coalesce(max(uses), 0) AS top_rows
FROM profiled LEFT JOIN counted USING (side, column_name)
GROUP BY side, column_name
