WITH versions AS (FROM $flat_patients WHERE patient_id IS NOT NULL)
SELECT * EXCLUDE (_ingest_timestamp, _row_id), _ingest_timestamp AS ingested_at,
    patient_id IN (SELECT patient_id FROM versions WHERE _ingest_timestamp > '2024-01-01') AS superseded
FROM versions WHERE _ingest_timestamp <= '2024-01-01'
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY _ingest_timestamp DESC, _row_id DESC) = 1
