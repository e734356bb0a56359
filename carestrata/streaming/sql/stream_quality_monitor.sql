SELECT _batch_id AS batch_id, count(*) AS total_rows, count(*) - count(observation_id) AS missing_id,
    count(*) - count(patient_id) AS missing_patient,
    count(*) FILTER (status NOT IN $observation_statuses) AS invalid_status,
    count(*) FILTER (value_numeric < low OR value_numeric > high) AS out_of_range,
    bool_and(observation_id IS NOT NULL AND patient_id IS NOT NULL AND (status IS NULL OR status IN $observation_statuses)) AS passed
FROM $flat_observations o LEFT JOIN vital_ranges r ON r.loinc_code = o.loinc_code AND unit = value_unit
GROUP BY _batch_id
