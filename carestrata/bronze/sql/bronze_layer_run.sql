SELECT resource_type, source_file, count(*) AS rows_written, count(*) - count(document) AS malformed_rows
FROM $delivered_lines WHERE resource_type IN ('Patient', 'Observation', 'Encounter')
GROUP BY ALL
