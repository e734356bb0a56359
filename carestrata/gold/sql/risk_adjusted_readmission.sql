WITH rated AS (
    SELECT facility_id, readmitted,
        avg(readmitted::INTEGER) OVER (PARTITION BY type_code, coalesce(age_band, 'unknown')) AS rate
    FROM $index_stays LEFT JOIN $banded_patients USING (patient_id)
)
SELECT facility_id, count(*) AS index_stays, count(*) FILTER (readmitted) AS observed, sum(rate) AS expected,
    observed / nullif(expected, 0) AS observed_to_expected
FROM rated GROUP BY facility_id
