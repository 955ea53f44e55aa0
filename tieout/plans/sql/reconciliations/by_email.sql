WITH e AS (
    SELECT email_address AS email, identity, count(*) AS copies FROM keyed_users GROUP BY ALL
), a AS (
    SELECT email, identity, count(*) AS copies FROM people GROUP BY ALL
), totals AS (
    SELECT coalesce(e.email, a.email) AS email, coalesce(sum(e.copies), 0)::BIGINT AS origin_rows,
        coalesce(sum(a.copies), 0)::BIGINT AS dest_rows, coalesce(sum(e.copies * a.copies), 0)::BIGINT AS matches
    FROM e FULL JOIN a ON e.identity IS NOT DISTINCT FROM a.identity
    GROUP BY 1
)
SELECT *, origin_rows * dest_rows - matches AS mismatches,
    if(dest_rows = 0, origin_rows, 0) AS missing, if(origin_rows = 0, dest_rows, 0) AS extra
FROM totals
