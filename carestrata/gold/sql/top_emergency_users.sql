SELECT facility_id,
    (row_number() OVER (PARTITION BY facility_id ORDER BY count(*) DESC, max(admit_ts) DESC, patient_id))::INTEGER AS visit_rank,
    patient_id, age_band, count(*) AS visit_count, max(admit_ts) AS last_visit
FROM $silver_encounters JOIN $banded_patients USING (patient_id)
WHERE class_code = 'EMER' AND status = 'finished' AND facility_id IS NOT NULL AND year(admit_ts) = 2024
GROUP BY facility_id, patient_id, age_band
QUALIFY visit_rank <= 10
