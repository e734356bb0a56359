WITH export_lines AS $first_deliveries,
landed_patients AS MATERIALIZED (
    SELECT *, delivered_at AS _ingest_timestamp, [_source_file, sha256(_raw)] AS _row_id FROM $parsed_patients
), named AS (
    SELECT 'history' AS kind, patient_id, CASE WHEN is_current THEN valid_from END AS since FROM $patient_history
    UNION ALL BY NAME SELECT 'name' AS kind, patient_id FROM $patient_names
    UNION ALL BY NAME SELECT 'address' AS kind, patient_id FROM $patient_addresses
    UNION ALL BY NAME SELECT 'contact' AS kind, patient_id FROM $patient_identifiers_and_contacts
    UNION ALL BY NAME SELECT patient_id, person_id FROM $patient_identity_clusters
    UNION ALL BY NAME SELECT patient_id, _ingest_timestamp FROM $flat_patients
    WHERE patient_id IS NOT NULL AND _ingest_timestamp <= '2025-01-04'
    UNION ALL BY NAME SELECT 'orphan' AS kind, patient_id
    FROM (SELECT patient_id FROM $delivered_observations UNION ALL SELECT patient_id FROM $delivered_encounters)
    ANTI JOIN $silver_patients USING (patient_id)
)
SELECT patient_id, count(*) FILTER (kind = 'history') AS history_rows, count(*) FILTER (kind = 'name') AS name_rows,
    count(*) FILTER (kind = 'address') AS address_rows, count(*) FILTER (kind = 'contact') AS contact_rows,
    count(*) FILTER (kind = 'orphan') AS orphan_rows, any_value(since) AS current_since,
    any_value(person_id) AS person_id, max(_ingest_timestamp) AS snapshot_ingested_at
FROM named GROUP BY patient_id
