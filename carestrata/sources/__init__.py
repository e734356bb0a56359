"""Data I/O: resource schemas, NDJSON deliveries, tables and the shared work folder."""
