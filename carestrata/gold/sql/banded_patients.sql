SELECT *, CASE
    WHEN birth_date IS NULL OR birth_date > '2025-01-01' THEN 'unknown'
    WHEN birth_date > '2007-01-01' THEN '0-17' WHEN birth_date > '1990-01-01' THEN '18-34'
    WHEN birth_date > '1975-01-01' THEN '35-49' WHEN birth_date > '1960-01-01' THEN '50-64'
    ELSE '65+' END AS age_band
FROM $silver_patients
