"""Bronze layer: unmodified source data with lineage metadata."""
