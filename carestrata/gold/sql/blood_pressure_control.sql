WITH readings AS (FROM $standard_readings WHERE year(effective_datetime) = 2024), pressures AS (
    SELECT patient_id, min(s.standard_value) < 140 AND min(d.standard_value) < 90 AS controlled
    FROM readings s JOIN readings d USING (patient_id, effective_datetime)
    WHERE s.loinc_code = 'V101-1' AND d.loinc_code = 'V102-9'
    GROUP BY patient_id, effective_datetime
    QUALIFY effective_datetime = max(effective_datetime) OVER (PARTITION BY patient_id)
)
SELECT age_band, state, count(*) AS patient_count, count(controlled) AS measured_count,
    count(*) FILTER (controlled) AS controlled_count, avg(controlled::INTEGER) AS control_rate
FROM $banded_patients LEFT JOIN pressures USING (patient_id) GROUP BY ALL
