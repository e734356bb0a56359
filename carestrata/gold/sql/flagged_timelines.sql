-- The enclosing query's encounters with their length and readmission flag.
SELECT *, (epoch_us(discharge_ts) - epoch_us(admit_ts)) / 3600e6 AS los_hours,
    CASE WHEN patient_id IS NOT NULL AND admit_ts IS NOT NULL
        THEN lag(discharge_ts) OVER (PARTITION BY patient_id ORDER BY admit_ts NULLS LAST, encounter_id) END AS prior_discharge_ts,
    (admit_ts <= prior_discharge_ts + INTERVAL 720 HOUR) IS TRUE AS is_readmission
FROM encounters
