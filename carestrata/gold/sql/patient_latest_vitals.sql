WITH newest AS (
    FROM $standard_readings
    WHERE effective_datetime <= '2025-01-01' AND loinc_code IN ('V101-1', 'V102-9', 'V103-7', 'V105-2', 'V106-0', 'V109-4')
    QUALIFY row_number() OVER (PARTITION BY patient_id, loinc_code ORDER BY effective_datetime DESC, observation_id DESC) = 1
)
SELECT patient_id,
    max(standard_value) FILTER (loinc_code = 'V101-1') AS systolic,
    max(standard_value) FILTER (loinc_code = 'V102-9') AS diastolic,
    max(standard_value) FILTER (loinc_code = 'V103-7') AS pulse,
    max(standard_value) FILTER (loinc_code = 'V105-2') AS temperature,
    max(standard_value) FILTER (loinc_code = 'V106-0') AS oxygen,
    max(standard_value) FILTER (loinc_code = 'V109-4') AS weight_index,
    max(effective_datetime) AS last_measured
FROM $silver_patients LEFT JOIN newest USING (patient_id) GROUP BY patient_id
