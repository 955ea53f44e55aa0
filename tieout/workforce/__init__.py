"""Tables, ID translations, extracts and mappings for the workforce system migration."""
