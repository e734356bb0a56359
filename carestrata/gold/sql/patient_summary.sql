WITH visits AS $flagged_encounters, results AS $silver_observations
SELECT patient_id, age_band, gender, state,
    (SELECT count(*) FROM visits v WHERE v.patient_id = p.patient_id) AS encounter_count,
    (SELECT count(*) FROM visits v WHERE v.patient_id = p.patient_id AND class_code = 'IMP') AS inpatient_count,
    (SELECT count(*) FROM visits v WHERE v.patient_id = p.patient_id AND class_code = 'EMER') AS emergency_count,
    (SELECT count(*) FROM visits v WHERE v.patient_id = p.patient_id AND is_readmission) AS readmission_count,
    (SELECT count(*) FROM results r WHERE r.patient_id = p.patient_id) AS observation_count,
    (SELECT max(admit_ts) FROM visits v WHERE v.patient_id = p.patient_id) AS last_admit_ts,
    (SELECT max(effective_datetime) FROM results r WHERE r.patient_id = p.patient_id) AS last_observed,
    (
        SELECT facility_id FROM visits v WHERE v.patient_id = p.patient_id AND facility_id IS NOT NULL
        GROUP BY facility_id ORDER BY count(*) DESC, facility_id LIMIT 1
    ) AS usual_facility_id
FROM $banded_patients p
