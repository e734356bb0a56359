-- One flag per rule for the enclosing query's checked rows.
SELECT encounter_id AS id,
    encounter_id IS NULL AS encounter_id_not_null,
    patient_id IS NULL AS patient_id_not_null,
    admit_ts IS NULL AS admit_ts_not_null,
    (status NOT IN $encounter_statuses) IS TRUE AS status_allowed,
    (discharge_ts < admit_ts) IS TRUE AS period_ordered,
    row_number() OVER (PARTITION BY encounter_id) > 1 AS encounter_id_unique
FROM checked
