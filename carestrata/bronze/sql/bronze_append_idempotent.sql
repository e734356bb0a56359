SELECT DISTINCT ON (resource_type, line) resource_type, sha256(line) AS content_key, batch_id, source_file, line AS raw
FROM $delivered_lines ORDER BY batch_id, source_file
