SELECT sha256('demo-salt' || patient_id) AS patient_token, sha256('demo-salt' || first_name) AS first_name_token,
    sha256('demo-salt' || last_name) AS last_name_token, sha256('demo-salt' || mrn) AS mrn_token,
    sha256('demo-salt' || birth_date::VARCHAR) AS birth_date_token, gender, state
FROM $silver_patients
