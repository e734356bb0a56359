"""Data quality suites, the silver-to-gold quality gate, and monitoring reports."""
