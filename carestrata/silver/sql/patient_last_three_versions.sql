SELECT * EXCLUDE (_ingest_timestamp, _row_id),
    (row_number() OVER (PARTITION BY patient_id ORDER BY _ingest_timestamp DESC, _row_id DESC))::INTEGER AS version_rank,
    _ingest_timestamp, _row_id
FROM (SELECT DISTINCT * FROM $flat_patients WHERE patient_id IS NOT NULL)
QUALIFY version_rank <= 3
