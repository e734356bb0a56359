WITH registrations AS (SELECT patient_id, min(_ingest_timestamp) AS registered_at FROM $flat_patients GROUP BY ALL)
SELECT patient_id, min(_ingest_timestamp) AS first_seen_at, registered_at, count(DISTINCT _row_id) AS early_rows,
    if(registered_at IS NULL, 'waiting', 'resolved') AS status
FROM $flat_observations LEFT JOIN registrations USING (patient_id)
WHERE patient_id IS NOT NULL AND (registered_at IS NULL OR registered_at > _ingest_timestamp)
GROUP BY patient_id, registered_at
