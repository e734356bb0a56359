SELECT age_band, gender, state, count(*) AS patient_count FROM $banded_patients GROUP BY ALL
