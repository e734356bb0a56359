-- Patient by patient: each step coarsens one detail of those who share their row with under ten others.
WITH detailed AS (
    SELECT left(birth_date::VARCHAR, 4) AS born, gender, state, left(postal_code, 3) AS postal_area
    FROM $silver_patients
), by_state AS (
    SELECT * REPLACE (if(count(*) OVER (PARTITION BY p) >= 11, postal_area, NULL) AS postal_area)
    FROM detailed p
), by_decade AS (
    SELECT * REPLACE (if(count(*) OVER (PARTITION BY p) >= 11, born, left(born, 3) || '0s') AS born)
    FROM by_state p
), placeless AS (
    SELECT * REPLACE (if(count(*) OVER (PARTITION BY p) >= 11, state, NULL) AS state) FROM by_decade p
), ageless AS (
    SELECT * REPLACE (if(count(*) OVER (PARTITION BY p) >= 11, born, NULL) AS born) FROM placeless p
), released AS (
    SELECT * REPLACE (if(count(*) OVER (PARTITION BY p) >= 11, gender, NULL) AS gender) FROM ageless p
)
SELECT born, gender, state, postal_area, count(*) AS patient_count FROM released GROUP BY ALL
