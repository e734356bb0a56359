SELECT state, postal_code, count(*) AS patient_count, count(*) / sum(count(*)) OVER (PARTITION BY state) AS share_of_state
FROM $silver_patients GROUP BY state, postal_code
