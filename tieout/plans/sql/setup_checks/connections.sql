WITH registry AS (
    SELECT db_key, host, port, db_name, db_user, db_password,
        CASE WHEN lower(db_type) IN ('postgres', 'postgresql') THEN 'postgresql'
            WHEN lower(db_type) IN ('azuresql', 'azure_sql', 'sqlserver', 'mssql') THEN 'sqlserver'
        END AS engine
    FROM run_control WHERE sheet = 'registry'
    QUALIFY row_number() OVER (PARTITION BY db_key ORDER BY ord) = 1
), checked AS (
    SELECT ord, dataset_name, side, c.db_key,
        {'engine': engine, 'host': host, 'port': coalesce(port, if(engine = 'postgresql', 5432, 1433)),
            'db_name': db_name} AS details,
        CASE WHEN r.db_key IS NULL THEN 'unknown_key'
            WHEN engine IS NULL THEN 'unsupported_type'
            WHEN (host <> '' AND db_name <> '' AND db_user <> '' AND db_password <> '') IS NOT TRUE THEN 'missing_field'
        END AS problem
    FROM catalogue_sides c LEFT JOIN registry r ON r.db_key = c.db_key
    WHERE flag IN ('YES', 'TRUE', '1')
)
SELECT ord, dataset_name, side, db_key, unnest(if(problem IS NULL, details, NULL)), problem FROM checked
