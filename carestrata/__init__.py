"""Spark jobs that build bronze, silver and gold layers for nested clinical records."""
