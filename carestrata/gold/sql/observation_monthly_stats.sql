WITH weighted AS (
    SELECT *, strftime(effective_datetime, '%Y-%m') AS year_month,
        1 / count(*) OVER (PARTITION BY year_month, loinc_code, standard_unit, patient_id) AS weight
    FROM $standard_readings
)
SELECT year_month, loinc_code, standard_unit, count(*) AS reading_count, count(DISTINCT patient_id) AS patient_count,
    avg(standard_value) AS mean_value, stddev_samp(standard_value) AS stddev_value,
    min(standard_value) AS min_value, max(standard_value) AS max_value,
    sum(standard_value * weight) / sum(weight) AS mean_of_patient_means
FROM weighted GROUP BY ALL
