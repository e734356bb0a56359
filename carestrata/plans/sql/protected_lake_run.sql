WITH landed_patients AS (
    SELECT *, delivered_at AS _ingest_timestamp, [_source_file, sha256(_raw)] AS _row_id FROM $parsed_patients
), checked AS $banded_patients
SELECT age_band, gender, state, count(*) AS patient_count FROM checked
WHERE patient_id IN (SELECT id FROM $patient_faults WHERE NOT COLUMNS('.*_.*'))
GROUP BY ALL
