WITH texts AS (
    SELECT len(cells) AS width, [nullif(trim(cell, $SPACE), '') FOR cell IN cells] AS c, nullif(cells[5], '') AS remark
    FROM csv_records WHERE file_name = 'q_pay_rates_origin.csv' AND NOT is_header
), checked AS (
    SELECT *,
        CASE WHEN width > 5 THEN 'too_many_cells'
            WHEN NOT regexp_full_match(c[1], '[0-9]{1,18}') THEN 'employee_id'
            WHEN NOT regexp_full_match(c[2], '-?[0-9]{1,10}(\.[0-9]{1,2})?') THEN 'pay_rate'
            WHEN c[3] IS NOT NULL
                AND NOT (regexp_full_match(c[3], '\d{4}-\d\d-\d\d') AND try_cast(c[3] AS DATE) IS NOT NULL)
                THEN 'effective_date'
            WHEN lower(c[4]) NOT IN ('true', 'false') THEN 'is_exempt'
        END AS problem
    FROM texts
)
SELECT try_cast(c[1] AS BIGINT) AS employee_id, try_cast(c[2] AS DECIMAL(12, 2)) AS pay_rate,
    try_cast(c[3] AS DATE) AS effective_date, lower(c[4]) = 'true' AS is_exempt, remark, problem
FROM checked WHERE problem IS NULL
UNION ALL BY NAME
SELECT problem FROM checked WHERE problem IS NOT NULL
