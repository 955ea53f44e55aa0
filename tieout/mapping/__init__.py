"""Origin-to-destination column mappings and their transformation rules."""
