-- One flag per rule for the enclosing query's checked rows.
SELECT observation_id AS id,
    (status NOT IN $observation_statuses) IS TRUE AS status_allowed,
    patient_id IS NULL AS patient_id_not_null,
    row_number() OVER (PARTITION BY observation_id) > 1 AS observation_id_unique
FROM checked
