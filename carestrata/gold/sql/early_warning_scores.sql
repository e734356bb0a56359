WITH readings AS (
    FROM $standard_readings WHERE loinc_code IN ('V103-7', 'V101-1', 'V105-2', 'V106-0')
), latest AS (
    SELECT DISTINCT patient_id, effective_datetime,
        max(reading) FILTER (loinc_code = 'V103-7') OVER last_day AS pulse,
        max(reading) FILTER (loinc_code = 'V101-1') OVER last_day AS systolic,
        max(reading) FILTER (loinc_code = 'V105-2') OVER last_day AS temperature,
        max(reading) FILTER (loinc_code = 'V106-0') OVER last_day AS oxygen
    FROM (SELECT *, {taken: effective_datetime, id: observation_id, value: standard_value} AS reading FROM readings)
    WINDOW last_day AS (PARTITION BY patient_id ORDER BY effective_datetime RANGE INTERVAL 24 HOUR PRECEDING)
), signs AS (
    SELECT patient_id, effective_datetime, pulse.value AS pulse, systolic.value AS systolic,
        temperature.value AS temperature, oxygen.value AS oxygen
    FROM latest
)
SELECT *,
    CASE WHEN pulse <= 40 OR pulse > 130 THEN 3 WHEN pulse > 110 THEN 2
        WHEN pulse <= 50 OR pulse > 90 THEN 1 ELSE 0 END
    + CASE WHEN systolic <= 90 OR systolic > 219 THEN 3 WHEN systolic <= 100 THEN 2
        WHEN systolic <= 110 THEN 1 ELSE 0 END
    + CASE WHEN temperature <= 35 THEN 3 WHEN temperature > 39 THEN 2
        WHEN temperature <= 36 OR temperature > 38 THEN 1 ELSE 0 END
    + CASE WHEN oxygen <= 91 THEN 3 WHEN oxygen <= 93 THEN 2 WHEN oxygen <= 95 THEN 1 ELSE 0 END AS score,
    list_count([pulse, systolic, temperature, oxygen])::INTEGER AS signs_scored
FROM signs
