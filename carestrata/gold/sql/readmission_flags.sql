SELECT encounter_id, patient_id, admit_ts, discharge_ts, los_hours, prior_discharge_ts, is_readmission
FROM $flagged_encounters
