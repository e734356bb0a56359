SELECT * EXCLUDE (_ingest_timestamp, _row_id) FROM $flat_encounters
WHERE encounter_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY _ingest_timestamp DESC, _row_id DESC) = 1
