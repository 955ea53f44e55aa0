SELECT * FROM mapping_cells WHERE source_column IS NOT NULL AND target_column IS NOT NULL
