WITH patients AS $banded_patients
SELECT CASE grouping(age_band, gender, state)
        WHEN 1 THEN 'age_band_gender' WHEN 3 THEN 'age_band' WHEN 5 THEN 'gender' WHEN 6 THEN 'state' ELSE 'total' END AS breakdown,
    age_band, gender, state, count(*) AS patient_count, count(*) / (SELECT count(*) FROM patients) AS share
FROM patients GROUP BY GROUPING SETS ((gender), (age_band), (state), (age_band, gender), ())
HAVING count(*) > 0
