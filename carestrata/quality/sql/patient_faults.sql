-- One flag per rule for the enclosing query's checked rows.
SELECT patient_id AS id,
    patient_id IS NULL AS patient_id_not_null,
    (gender NOT IN ('male', 'female', 'other', 'unknown')) IS TRUE AS gender_allowed,
    (birth_date < '1900-01-01') IS TRUE AS birth_date_from_1900,
    (birth_date > '2025-01-01') IS TRUE AS birth_date_not_future,
    row_number() OVER (PARTITION BY patient_id) > 1 AS patient_id_unique
FROM checked
