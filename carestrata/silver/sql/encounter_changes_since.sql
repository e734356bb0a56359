WITH versions AS (FROM $flat_encounters WHERE encounter_id IS NOT NULL),
earlier AS (
    SELECT DISTINCT ON (encounter_id) * FROM versions WHERE _ingest_timestamp <= '2024-07-01'
    ORDER BY _ingest_timestamp DESC, _row_id DESC
), newest AS (
    SELECT DISTINCT ON (encounter_id) * FROM versions ORDER BY _ingest_timestamp DESC, _row_id DESC
)
SELECT n.encounter_id, if(e.encounter_id IS NULL, 'added', 'changed') AS change_type,
    CASE WHEN change_type = 'changed' THEN concat_ws(',',
        CASE WHEN e.admit_ts IS DISTINCT FROM n.admit_ts THEN 'admit_ts' END,
        CASE WHEN e.class_code IS DISTINCT FROM n.class_code THEN 'class_code' END,
        CASE WHEN e.class_display IS DISTINCT FROM n.class_display THEN 'class_display' END,
        CASE WHEN e.discharge_ts IS DISTINCT FROM n.discharge_ts THEN 'discharge_ts' END,
        CASE WHEN e.facility_id IS DISTINCT FROM n.facility_id THEN 'facility_id' END,
        CASE WHEN e.facility_name IS DISTINCT FROM n.facility_name THEN 'facility_name' END,
        CASE WHEN e.patient_id IS DISTINCT FROM n.patient_id THEN 'patient_id' END,
        CASE WHEN e.status IS DISTINCT FROM n.status THEN 'status' END,
        CASE WHEN e.type_code IS DISTINCT FROM n.type_code THEN 'type_code' END,
        CASE WHEN e.type_display IS DISTINCT FROM n.type_display THEN 'type_display' END
    ) END AS changed_columns,
    n._ingest_timestamp AS ingested_at
FROM newest n LEFT JOIN earlier e ON e.encounter_id = n.encounter_id
WHERE changed_columns IS DISTINCT FROM ''
