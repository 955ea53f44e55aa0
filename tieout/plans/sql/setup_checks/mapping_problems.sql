WITH usable AS (
    SELECT * FROM mapping_cells WHERE source_column IS NOT NULL AND target_column IS NOT NULL
)
SELECT mapping_file, ord, 'unknown_rule' AS problem FROM usable
    WHERE rule NOT IN ('direct', 'bool_to_int', 'idmap', 'strip_prefix')
UNION ALL SELECT mapping_file, ord, 'bad_params' FROM usable WHERE NOT params_valid
UNION ALL SELECT mapping_file, ord, 'idmap_params' FROM usable
    WHERE rule = 'idmap' AND params_valid AND (lookup_column <> '' AND return_column <> '') IS NOT TRUE
UNION ALL SELECT mapping_file, ord, 'unknown_dedupe' FROM usable
    WHERE rule = 'idmap' AND dedupe NOT IN ('', 'first', 'last', 'most_common')
UNION ALL SELECT mapping_file, ord, 'repeated_source' FROM usable
    QUALIFY row_number() OVER (PARTITION BY mapping_file, lower(source_column) ORDER BY ord) > 1
UNION ALL SELECT mapping_file, ord, 'repeated_target' FROM usable
    QUALIFY row_number() OVER (PARTITION BY mapping_file, lower(target_column) ORDER BY ord) > 1
UNION ALL SELECT mapping_file, ord, 'blank_key' FROM mapping_cells WHERE is_key AND ord NOT IN (SELECT ord FROM usable)
UNION ALL SELECT DISTINCT mapping_file, NULL::BIGINT, 'no_key' FROM mapping_cells
    WHERE mapping_file NOT IN (SELECT mapping_file FROM usable WHERE is_key)
