WITH stays AS (
    SELECT *,
        to_days((('0x' || left(sha256('demo-salt' || 'shift/' || coalesce(patient_id, encounter_id)), 8))::BIGINT
            % 365 + 1)::INTEGER) AS shift,
        CASE WHEN birth_date <= admit_ts::DATE THEN year(admit_ts) - year(birth_date)
            - (strftime(admit_ts, '%m%d') < strftime(birth_date, '%m%d'))::INTEGER END AS years
    FROM $silver_encounters LEFT JOIN $silver_patients USING (patient_id)
)
SELECT sha256('demo-salt' || encounter_id) AS encounter_token,
    sha256('demo-salt' || patient_id) AS patient_token, gender,
    if(years > 90, 90, years)::INTEGER AS age_years, status, class_code, type_code,
    admit_ts - shift AS admit_ts, discharge_ts - shift AS discharge_ts
FROM stays
