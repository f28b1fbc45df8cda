"""Input readers, column mappings and table storage."""
