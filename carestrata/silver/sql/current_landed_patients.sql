SELECT id AS patient_id, identifier, name, address, telecom, link FROM landed_patients
WHERE lower(trim(id, ' ')) NOT IN ('', 'null')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _ingest_timestamp DESC, _row_id DESC) = 1
