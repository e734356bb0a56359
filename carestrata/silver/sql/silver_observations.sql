SELECT * EXCLUDE (_row_id, _batch_id) FROM $flat_observations
WHERE observation_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY observation_id ORDER BY _ingest_timestamp DESC, _row_id DESC) = 1
