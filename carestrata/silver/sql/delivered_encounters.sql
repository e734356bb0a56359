-- Silver's rules on delivered lines: their time, file and hash stand in for the landing order.
WITH landed_encounters AS (
    SELECT *, delivered_at AS _ingest_timestamp, [_source_file, sha256(_raw)] AS _row_id FROM $parsed_encounters
)
FROM $silver_encounters
