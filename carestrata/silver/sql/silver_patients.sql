SELECT * EXCLUDE (_ingest_timestamp, _row_id) FROM $flat_patients
WHERE patient_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY _ingest_timestamp DESC, _row_id DESC) = 1
