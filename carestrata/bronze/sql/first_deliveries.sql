-- The archive without the lines that were delivered before.
FROM main.export_lines
QUALIFY row_number() OVER (PARTITION BY resource_type, line ORDER BY delivered_at, source_file) = 1
