-- The numbers of the enclosing query's flat rows (_row_id, id, patient_id) that an erasure removes.
SELECT _row_id
FROM (SELECT *, (patient_id IN (SELECT patient_id FROM erasure_requests)) IS TRUE AS listed FROM flat)
QUALIFY listed OR id IS NOT NULL AND first(listed) OVER (PARTITION BY id ORDER BY _ingest_timestamp DESC, _row_id DESC)
