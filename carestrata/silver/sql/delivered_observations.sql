-- Silver's rules on delivered lines: their time, file and hash stand in for the landing order.
WITH landed_observations AS (
    SELECT *, delivered_at AS _ingest_timestamp, [_source_file, sha256(_raw)] AS _row_id, 0 AS _batch_id
    FROM $parsed_observations
)
FROM $silver_observations
