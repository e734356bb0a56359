WITH encounters AS $flagged_encounters,
type_names AS (
    SELECT type_code, type_display AS type_name FROM encounters WHERE type_display IS NOT NULL
    GROUP BY type_code, type_display
    QUALIFY row_number() OVER (PARTITION BY type_code ORDER BY count(*) DESC, type_display) = 1
)
SELECT encounter_id, e.patient_id, version_no, gender, state, postal_code, facility_id, org_name, class_code,
    type_code, type_name, admit_ts::DATE AS admit_date, los_hours, is_readmission
FROM encounters e
LEFT JOIN $patient_history h ON h.patient_id = e.patient_id AND if(admit_ts IS NULL, is_current,
    (version_no = 1 OR valid_from <= admit_ts) AND (is_current OR admit_ts < valid_to))
LEFT JOIN organizations ON org_id = facility_id
LEFT JOIN type_names USING (type_code)
