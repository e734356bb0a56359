"""Full and incremental pipeline runs across all layers, and the run log."""
