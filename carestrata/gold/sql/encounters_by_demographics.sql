SELECT coalesce(p.age_band, 'unknown') AS age_band, gender, class_code, count(*) AS encounter_count,
    count(DISTINCT patient_id) AS patient_count, avg(los_hours) AS avg_los_hours,
    count(*) FILTER (is_readmission) AS readmission_count, avg(is_readmission::INTEGER) AS readmission_rate
FROM $flagged_encounters LEFT JOIN $banded_patients p USING (patient_id) GROUP BY ALL
