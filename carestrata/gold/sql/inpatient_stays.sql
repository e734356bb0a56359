FROM $flagged_encounters
WHERE class_code = 'IMP' AND status = 'finished' AND patient_id IS NOT NULL AND admit_ts <= discharge_ts
