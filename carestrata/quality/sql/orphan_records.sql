SELECT *, if(patient_id IS NULL, 'no_reference', 'unknown_patient') AS reason
FROM (
    SELECT 'observations' AS table_name, observation_id AS resource_id, patient_id FROM $silver_observations
    UNION ALL SELECT 'encounters', encounter_id, patient_id FROM $silver_encounters
) ANTI JOIN $silver_patients USING (patient_id)
