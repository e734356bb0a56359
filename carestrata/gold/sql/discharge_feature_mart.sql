WITH visits AS $silver_encounters, readings AS $standard_readings
SELECT encounter_id, s.patient_id, facility_id, type_code, discharge_ts, los_hours, gender,
    CASE WHEN birth_date <= admit_ts::DATE THEN
        year(admit_ts) - year(birth_date) - (strftime(admit_ts, '%m%d') < strftime(birth_date, '%m%d'))::INTEGER
    END::INTEGER AS age_years,
    (
        SELECT count(*) FROM visits v WHERE v.patient_id = s.patient_id
            AND v.admit_ts < s.admit_ts AND v.admit_ts >= s.admit_ts - INTERVAL 8760 HOUR
    ) AS prior_encounters,
    (
        SELECT count(*) FROM visits v WHERE v.patient_id = s.patient_id AND v.class_code = 'IMP'
            AND v.admit_ts < s.admit_ts AND v.admit_ts >= s.admit_ts - INTERVAL 8760 HOUR
    ) AS prior_inpatient,
    (
        SELECT arg_max(standard_value, (effective_datetime, observation_id)) FROM readings r
        WHERE r.patient_id = s.patient_id AND loinc_code = 'V103-7' AND effective_datetime <= s.discharge_ts
    ) AS last_pulse,
    (
        SELECT arg_max(standard_value, (effective_datetime, observation_id)) FROM readings r
        WHERE r.patient_id = s.patient_id AND loinc_code = 'V106-0' AND effective_datetime <= s.discharge_ts
    ) AS last_oxygen,
    readmitted
FROM $index_stays s LEFT JOIN $silver_patients p ON p.patient_id = s.patient_id
