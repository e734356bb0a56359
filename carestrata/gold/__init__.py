"""The gold layer: population health marts and measures."""
